"""Daily bundles of raw packets for the instrument teams, and their manifest.

Bundles from high-rate satellites can be very large, so they are stored as numbered chunks built
in parallel. Only the checksum needs all of a bundle's chunks in one task, which streams them.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, length, row_number, shiftleft
from pyspark.sql.pandas.types import from_arrow_schema

from orbitlake.functions.times import utc_day
from orbitlake.operators.packets import INTACT, explode_packets, with_headers
from orbitlake.series import in_equal_slices

BUNDLE_KEY = ("satellite_id", "apid", "day")

_ROWS_PER_BATCH = 10_000


def bundle_chunks(telemetry: DataFrame, packets_per_chunk: int = 256) -> DataFrame:
    """Deduplicate intact packets and chunk them by satellite, APID and UTC day of `packet_time`.

    To reassemble a bundle, concatenate `data` in `chunk` order. The result is a contiguous
    sequence of packets sorted by time and then by raw bytes.
    """
    exploded = explode_packets(telemetry.select("satellite_id", "payload_packets"))
    intact = with_headers(exploded).where(col("status") == INTACT)
    packets = intact.select(
        "satellite_id", "apid", "packet_time", "raw_data"
    ).distinct()
    packets_with_day = packets.withColumn("day", utc_day("packet_time"))
    sliced, series = in_equal_slices(
        packets_with_day, BUNDLE_KEY, ("packet_time", "raw_data")
    )
    chunk_in_slice = floor((row_number().over(series.in_slice) - 1) / packets_per_chunk)
    return (
        series.with_slice(sliced)
        .withColumn(
            "chunk", shiftleft(col(series.time).cast("long"), 32) + chunk_in_slice
        )
        .groupBy(*BUNDLE_KEY, "chunk")
        .agg(
            count("*").alias("packets"),
            F.min("packet_time").alias("first_time"),
            F.max("packet_time").alias("last_time"),
            expr(
                "listagg(raw_data) WITHIN GROUP (ORDER BY packet_time, raw_data)"
            ).alias("data"),
        )
    )


def bundle_manifest(chunks: DataFrame) -> DataFrame:
    """Return each bundle's packet count, size in bytes, time range and upper-case hex SHA-256."""
    keys = list(BUNDLE_KEY)
    key_fields = {"satellite_id": pa.string(), "apid": pa.int32(), "day": pa.date32()}
    output_schema = pa.schema(key_fields | {"checksum": pa.string()})

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key_values, bundle_rows in groupby(rows, itemgetter(*keys)):
            digest = hashlib.sha256()
            for chunk in bundle_rows:
                digest.update(chunk["data"])
            yield dict(zip(keys, key_values), checksum=digest.hexdigest().upper())

    def iter_checksum_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        checksum_rows = compute_checksums(batches)
        while rows := list(islice(checksum_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    ordered = (
        chunks.repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
        .select(*keys, "data")
    )
    checksums = ordered.mapInArrow(
        iter_checksum_batches, from_arrow_schema(output_schema)
    )
    bundle_stats = chunks.groupBy(*keys).agg(
        F.sum("packets").alias("packets"),
        F.sum(length("data")).alias("bundle_bytes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return bundle_stats.join(checksums, keys)
