"""Audits that check the payload sends the expected packets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    lit,
    when,
)

from orbitlake import mission
from orbitlake.functions.numbers import is_true
from orbitlake.functions.rows import lookup, one_row_each
from orbitlake.functions.times import seconds_between
from orbitlake.mission import HOUSEKEEPING_APID, IMAGING_APID, SCIENCE_APID
from orbitlake.operators.messages import has_apid, in_state, merge_messages
from orbitlake.operators.packets import (
    explode_packets,
    with_headers,
    with_payload_values,
)
from orbitlake.schemas import MESSAGE_KEY
from orbitlake.series import PER_SATELLITE, Measure, runs, with_previous

# The allowed APID lists for a message in each state. Order matters.
EXPECTED_APIDS_BY_STATE = {
    mission.NOMINAL: [
        [HOUSEKEEPING_APID],
        [HOUSEKEEPING_APID, IMAGING_APID],
        [HOUSEKEEPING_APID, SCIENCE_APID],
        [HOUSEKEEPING_APID, IMAGING_APID, SCIENCE_APID],
    ],
    mission.DOWNLINK_PASS: [[HOUSEKEEPING_APID, IMAGING_APID]],
    mission.ECLIPSE: [[]],
    mission.SAFE_MODE: [[]],
}


def payload_mix_audit(telemetry: DataFrame) -> DataFrame:
    """Find messages whose APID list is invalid for their state, with a reason for each."""
    allowed_by_state = {
        state: [",".join(map(str, apids)) for apids in apid_lists]
        for state, apid_lists in EXPECTED_APIDS_BY_STATE.items()
    }
    observed_apids = array_join(
        col("payload_packets.apid").cast("array<string>"), ",", "-"
    )
    reason = (
        when(in_state(mission.ECLIPSE, mission.SAFE_MODE), "packets_while_idle")
        .when(~has_apid(HOUSEKEEPING_APID), "missing_housekeeping")
        .when(
            in_state(mission.DOWNLINK_PASS) & ~has_apid(IMAGING_APID),
            "missing_downlink",
        )
        .otherwise("unexpected_packets")
    )
    messages = telemetry.filter(in_state(*allowed_by_state)).select(
        *MESSAGE_KEY,
        "state",
        coalesce(observed_apids, lit("")).alias("apids"),
        reason.alias("reason")
    )
    is_allowed = array_contains(lookup(col("state"), allowed_by_state), col("apids"))
    return messages.filter(~is_allowed).distinct()


def science_cadence_audit(
    telemetry: DataFrame, cadence: int = mission.SCIENCE_CADENCE
) -> DataFrame:
    """Find early or late science messages, expecting one every `cadence` nominal messages.

    Messages in other states are not counted. After a loss of contact, the count is unknown until
    the next science message.
    """
    is_nominal = is_true(in_state(mission.NOMINAL))
    messages = merge_messages(
        telemetry, "state", listed=bool_or(has_apid(SCIENCE_APID))
    ).select(
        *MESSAGE_KEY,
        is_nominal.alias("nominal"),
        (is_nominal & col("listed")).alias("science")
    )
    # A cycle runs from one science message (exclusive) to the next (inclusive).
    cycles = runs(
        messages,
        PER_SATELLITE,
        max_gap_s=mission.MAX_GAP_S,
        watch=("science",),
        breaks=lambda previous, _: previous["science"],
        measures={"nominal_messages": Measure.count(col("nominal"))},
        keep=col("nominal_messages") != cadence,
    )
    in_contact = (
        seconds_between("before.timestamp_utc", "start_time") <= mission.MAX_GAP_S
    )
    return cycles.filter(col("last.science") & in_contact).select(
        "satellite_id",
        col("end_time").alias("timestamp_utc"),
        col("before.timestamp_utc").alias("previous_time"),
        "nominal_messages",
        when(col("nominal_messages") < cadence, "early")
        .otherwise("late")
        .alias("verdict"),
    )


def image_counter_audit(telemetry: DataFrame) -> DataFrame:
    """Find mismatches between the on-board image counter and the captures or downlink reports.

    The counter is read before its message's own capture, so it increments in the next message.
    """
    packets = with_payload_values(
        with_headers(explode_packets(telemetry, keep_empty=True))
    )
    has_imaging_packet = bool_or(col("apid") == IMAGING_APID)
    messages = packets.groupBy(*MESSAGE_KEY).agg(
        F.min("image_count").cast("long").alias("counter"),
        F.min("downlink_count").alias("reported"),
        is_true((F.min("state") == mission.NOMINAL) & has_imaging_packet)
        .cast("long")
        .alias("captures"),
    )
    with_counter = messages.dropna(subset="counter")
    paired = with_previous(
        with_counter, PER_SATELLITE, ("counter", "captures"), mission.MAX_GAP_S
    )
    rules = {
        "counter_step": {
            "expected": col("previous_counter") + col("previous_captures"),
            "observed": col("counter"),
        },
        "downlink_count": {"expected": col("counter"), "observed": col("reported")},
    }
    checks = one_row_each(paired, MESSAGE_KEY, "rule", rules)
    return checks.filter(col("expected") != col("observed"))
