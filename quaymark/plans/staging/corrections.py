"""Late-arriving corrections to port call times, delays and crane moves, applied as if sequentially by update id.

Most updates can be validated independently, and a simple aggregation finds the latest value of each column. Only
timing updates depend on previously applied updates, so only they are processed in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline

from quaymark.functions.conditions import sql_or, case_when
from quaymark.functions.dates import MICROS_PER_HOUR, rounded_hours, wall_clock_micros
from quaymark.model.tables import CALL_UPDATES, CALLS
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import flag_key_exists
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.scratch import Scratch

# Maximum timing updates processed per call in each pass. Limits the size of the array collected into one row.
RETIMINGS_PER_PASS = 10_000

_ID = CALLS.id_column
_TIMING_COLUMNS = ("berth_datetime", "departure_datetime", "delay_hours")
_CORRECTABLE_COLUMNS = (*_TIMING_COLUMNS, "crane_moves_total", "is_delayed")
_IS_TIMING_UPDATE = sql_or(f"{column} IS NOT NULL" for column in _TIMING_COLUMNS)
_MAX_HOURS = "999999.99"


def validate_updates(
    calls: DataFrame, updates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) to the materialised ``updates``. Both inputs must be deduplicated."""
    error_conditions = {
        "unknown_call": "NOT call_known",
        "bad_flag": "is_delayed NOT IN (0, 1)",
    }
    flagged_df = flag_key_exists(
        updates, calls.select(_ID), "call_known", row_id="update_id"
    )
    validated_df = scratch.keep(
        flagged_df.select(
            *CALL_UPDATES.columns, case_when(error_conditions).alias("flaw")
        )
    )
    rejected_df = _find_rejected_timing_updates(
        calls, validated_df.filter(f"flaw IS NULL AND ({_IS_TIMING_UPDATE})"), scratch
    )
    return validated_df.join(rejected_df, "update_id", "left").selectExpr(
        *CALL_UPDATES.columns, "nvl(flaw, reason) AS reason"
    )


def apply_corrections(calls: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Apply the accepted updates and return only the affected ``calls``, cast to the table schema."""
    latest_exprs = {
        f"new_{name}": f"max_by({name}, update_id) FILTER (WHERE {name} IS NOT NULL)"
        for name in _CORRECTABLE_COLUMNS
    }
    joined_df = calls.join(
        summarise(
            accepted_df, [_ID], **latest_exprs, is_retimed=f"any({_IS_TIMING_UPDATE})"
        ),
        _ID,
    )
    merged_df = joined_df.withColumns(
        {name: coalesce(f"new_{name}", name) for name in _CORRECTABLE_COLUMNS}
    )
    duration_exprs = {
        name: f"if(is_retimed, {expr}, {name})"
        for name, expr in _build_duration_expressions(*_TIMING_COLUMNS).items()
    }
    cast_exprs = (
        f"cast({duration_exprs.get(name, name)} AS {data_type}) AS {name}"
        for name, data_type in CALLS.types.items()
    )
    return merged_df.selectExpr(*cast_exprs)


def _find_rejected_timing_updates(
    calls: DataFrame, timing_updates_df: DataFrame, scratch: Scratch
) -> DataFrame:
    histories = OrderedGroups.of(
        timing_updates_df.select(_ID, "update_id", *_TIMING_COLUMNS),
        [_ID],
        ["update_id"],
        scratch=scratch,
    )
    indexed_df = histories.with_sum_before("earlier", "1").rows
    with_batch_index_df = indexed_df.selectExpr(
        "*", f"earlier div {RETIMINGS_PER_PASS} AS turn"
    )
    sorted_updates_expr = (
        f"sort_array(collect_list(struct(update_id, {', '.join(_TIMING_COLUMNS)})))"
    )
    batches_df = scratch.keep(
        summarise(with_batch_index_df, [_ID, "turn"], updates=sorted_updates_expr)
    )
    state_df = calls.selectExpr(
        _ID, "arrival_datetime", f"struct({', '.join(_TIMING_COLUMNS)}) AS timing"
    )
    rejected_dfs = []
    for batch_index in range(
        batches_df.selectExpr("coalesce(max(turn), 0) + 1").first()[0]
    ):
        folded_df = (
            batches_df.filter(f"turn = {batch_index}")
            .join(state_df, _ID)
            .selectExpr(_ID, "arrival_datetime", _build_update_fold_sql())
        )
        batch_result_df = scratch.keep(folded_df)
        state_df = batch_result_df.select(_ID, "arrival_datetime", "state.timing")
        rejected_dfs.append(batch_result_df.select(inline("state.refused")))
    return union_all(rejected_dfs)


def _build_update_fold_sql() -> str:
    """Build SQL for the ``state`` after applying a call's ``updates`` to its ``timing``, rejecting invalid ones."""
    berth, departure, delay = (f"tried.{name}" for name in _TIMING_COLUMNS)
    duration_exprs = _build_duration_expressions(berth, departure, delay)
    error_conditions = {
        "berthing_before_arrival": f"{berth} < arrival_datetime",
        "departure_before_berthing": f"{departure} < {berth}",
        "delay_exceeds_stay": f"{duration_exprs['at_berth_hours']} < 0",
        "too_many_hours": sql_or(
            f"abs({expr}) > {_MAX_HOURS}" for expr in duration_exprs.values()
        ),
    }
    rejection_clauses = " ".join(
        f"""WHEN {condition} THEN struct(
            so_far.timing, concat(so_far.refused, array(struct(next.update_id, '{reason}' AS reason))) AS refused)"""
        for reason, condition in error_conditions.items()
    )
    candidate_fields = ", ".join(
        f"coalesce(next.{name}, so_far.timing.{name}) AS {name}"
        for name in _TIMING_COLUMNS
    )
    return f"""aggregate(
        updates,
        struct(timing, cast(array() AS array<struct<update_id: bigint, reason: string>>) AS refused),
        (so_far, next) -> transform(
            array(struct({candidate_fields})), tried -> CASE {rejection_clauses} ELSE struct(tried AS timing, so_far.refused) END
        )[0]
    ) AS state"""


def _build_duration_expressions(
    berth: str, departure: str, delay: str
) -> dict[str, str]:
    arrival_micros, berth_micros, departure_micros = map(
        wall_clock_micros, ("arrival_datetime", berth, departure)
    )
    return {
        "berth_waiting_hours": rounded_hours(f"{berth_micros} - {arrival_micros}"),
        "at_berth_hours": rounded_hours(
            f"{departure_micros} - {berth_micros} - bigint(nvl({delay}, 0) * {MICROS_PER_HOUR})"
        ),
        "turnaround_hours": rounded_hours(f"{departure_micros} - {arrival_micros}"),
    }
