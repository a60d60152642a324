"""CLI entry point for `python -m orbitlake` and `spark-submit`."""

from orbitlake.cli import main

if __name__ == "__main__":
    main()
