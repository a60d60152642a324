"""Markov chain model of each satellite's state transitions."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    pandas_udf,
    posexplode,
    when,
)

from orbitlake.mission import NOMINAL, STATES
from orbitlake.operators.states import state_pairs

_PROBABILITY_EPSILON = 1e-12


def state_markov_forecast(
    telemetry: DataFrame,
    horizons: Sequence[int] = (10, 100, 1000),
    start_state: str = NOMINAL,
) -> DataFrame:
    """Forecast state probabilities at each horizon, in ticks after `start_state`.

    Each satellite has its own transition matrix. States with no observed outgoing transitions are
    treated as absorbing.
    """
    n_states = len(STATES)
    start_index = STATES.index(start_state)

    @pandas_udf("array<double>")
    def forecast_probabilities(counts: pd.Series) -> pd.Series:
        transitions = np.stack(counts).reshape(-1, n_states, n_states).astype(float)
        transitions += np.eye(n_states) * (transitions.sum(axis=2, keepdims=True) == 0)
        transitions /= transitions.sum(axis=2, keepdims=True)
        forecasts = [
            np.linalg.matrix_power(transitions, h)[:, start_index] for h in horizons
        ]
        return pd.Series(list(np.hstack(forecasts)))

    counts = [
        count_if((col("previous_state") == previous) & (col("state") == state))
        for previous, state in product(STATES, STATES)
    ]
    matrices = (
        state_pairs(telemetry)
        .groupBy("satellite_id")
        .agg(array(*counts).alias("counts"))
    )
    index = col("place")
    probability = col("chance")
    return matrices.select(
        "satellite_id",
        posexplode(forecast_probabilities("counts")).alias("place", "chance"),
    ).select(
        "satellite_id",
        get(lit(list(horizons)), (index / n_states).cast("int")).alias("horizon"),
        get(lit(list(STATES)), index % n_states).alias("state"),
        when(probability < _PROBABILITY_EPSILON, 0.0)
        .otherwise(probability)
        .alias("probability"),
    )
