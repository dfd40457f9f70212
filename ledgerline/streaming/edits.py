"""Apply staff edits to the masters as they arrive.

The state of the stream is the winning edit per key (highest seq), kept as
a versioned table beside each master.  A micro-batch merges its edits into
that state; only keys whose winner changed are applied to the latest master
version.  Because a row's annotations depend only on the winning edit, the
result does not depend on arrival order, batch boundaries or redelivery,
and a replayed batch is recognised by its checkpoint and batch id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import collated
from ledgerline.operators import edits as ops
from ledgerline.specs import DatasetSpec
from ledgerline.streaming.sources import batch_name

STATE_COLUMNS = ["dataset", "record_key", "address", "location", "seq", "note", "action_date"]


def merge_winners(state: DataFrame | None, batch: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Winning edit per key over the previous winners and the batch's edits."""
    incoming = ops.valid_edits(batch, spec).select(*STATE_COLUMNS)
    rows = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    keys = [collated(c, spec.collation).alias(f"_k{i}") for i, c in enumerate(ops.edit_keys(spec))]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*STATE_COLUMNS), F.col("seq")).alias("w"))
        .select("w.*")
    )


def _same_winner(after: DataFrame, before: DataFrame):
    """Equal in all columns; key parts that a dataset lacks are NULL on both sides."""
    return reduce(lambda a, b: a & b, [after[c].eqNullSafe(before[c]) for c in STATE_COLUMNS])


def edits_batch_writer(specs: list[DatasetSpec], masters: dict, states: dict, outcomes_path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        name = batch_name(batch.sparkSession, checkpoint, batch_id)
        try:
            for spec in specs:
                master, state = masters[spec.name], states[spec.name]
                if state.applied("batch", name):
                    continue
                before = state.read() if state.latest_version() else None
                current = master.read()
                ops.edit_outcomes(batch, current, spec, before).write.mode("overwrite").parquet(
                    f"{outcomes_path}/dataset={spec.name}/batch={name.replace('/', '-')}"
                )
                after = merge_winners(before, batch, spec).persist()
                changed = after if before is None else after.join(before, _same_winner(after, before), "left_anti")
                if not changed.isEmpty():
                    applied = ops.apply_edits(current, changed, spec)
                    master.write(applied, {"batch": name})
                state.write(after, {"batch": name})
                after.unpersist()
        finally:
            batch.unpersist()

    return write


def start_edit_stream(edits: DataFrame, specs, masters: dict, states: dict, checkpoint: str, outcomes_path: str,
                      available_now: bool = True):
    writer = (
        edits.writeStream.queryName("worklist_edits")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(edits_batch_writer(list(specs), masters, states, outcomes_path, checkpoint))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def annotation_rows(masters: dict, specs) -> DataFrame:
    """dataset, key_text, note, action_date of every row of the given masters."""
    parts = [
        masters[s.name].read().select(
            F.lit(s.name).alias("dataset"), ops.edit_key_text(s).alias("key_text"), "note", "action_date"
        )
        for s in specs
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
