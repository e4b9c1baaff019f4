"""Replay stored tables through a stream in batches, picking up new data incrementally on later runs."""

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.model.views import Tables
from tillworks.operators.colocation import Step
from tillworks.runtime import files
from tillworks.runtime.threads import run_in_parallel
from tillworks.sources.destination import Destination
from tillworks.sources.tables import read_changed_files

DEFAULT_BATCHES = 3
_QUANTILE_ACCURACY_PER_BATCH = 20
_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


class OutOfOrder(Exception):
    """An order-sensitive log has a new row that precedes rows already ingested. Rebuild in a new folder."""


class ReplaySource:
    """A streaming file source that replays a table through an inbox folder in the destination.

    Each run applies `needed` to the rows of the table's new or modified files and stages the result as `batches`
    batches, ordered by the column `order_by`. A journal entry then points to a table of those files' metadata.
    Rows may be delivered twice, which the streams tolerate; deletes in the source table are not propagated.

    If `batches` is None, the `order_by` column holds each row's zero-based batch number. A number with no rows
    produces an empty batch, and later runs ingest only the numbers after those already staged.
    """

    def __init__(
        self,
        tables: Tables,
        name: str,
        destination: Destination,
        batches: int | None,
        order_by: str,
        needed: Step = lambda df: df,
        enforce_order: bool = False,
    ):
        if batches is not None and batches < 1:
            raise ValueError(f"A replay needs at least one batch, got {batches}")
        self.spark = destination.spark
        self._folder = destination.path(f"_inbox/{name}")
        self._batches = batches
        self._order = order_by
        self._order_matters = enforce_order
        self._journal = []
        while files.exists(self.spark, self._next_entry()):
            self._journal.append(files.read_json(self.spark, self._next_entry()))
        metadata_paths = [
            f"{self._folder}/{entry['stamps']}"
            for entry in self._journal
            if entry["stamps"]
        ]
        changed_df, self._stamps = read_changed_files(
            tables,
            name,
            self.spark.read.parquet(*metadata_paths) if metadata_paths else None,
        )
        self._rows = None if changed_df is None else needed(changed_df)
        self._schema = needed(tables[name]).schema

    @property
    def is_resumed(self) -> bool:
        """Whether anything has been staged yet."""
        return bool(self._journal)

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder}/rows")

    def stage(self) -> None:
        """Write the unprocessed rows as staged batches in a single pass, without exposing them to the stream yet.

        Raises:
            OutOfOrder: if order is enforced and a row arrives late.
        """
        if self._rows is None:
            return
        if self._order_matters and self.is_resumed:
            self._refuse_late_rows()
        staging_dir = f"staged/{uuid.uuid4().hex}"
        batched_df, batch_numbers = self._plan_deliveries()
        if not batch_numbers:
            return
        writers = {staging_dir: batched_df.write.partitionBy("delivery")}
        metadata_dir = None if self._stamps is None else f"{staging_dir}-files"
        if metadata_dir:
            writers[metadata_dir] = self._stamps.write
        run_in_parallel(
            self.spark,
            lambda folder: writers[folder].parquet(f"{self._folder}/{folder}"),
            writers,
        )
        batch_dirs = [f"{staging_dir}/delivery={number}" for number in batch_numbers]
        # Even an empty table produces one batch, so that the stream's output tables are created.
        for folder in batch_dirs[:1] if self._batches else batch_dirs:
            if not files.exists(self.spark, f"{self._folder}/{folder}"):
                self._rows.limit(0).write.parquet(f"{self._folder}/{folder}")
        files.make_folder(self.spark, f"{self._folder}/rows")
        pending_dirs = [*self._undelivered(), *batch_dirs]
        entry = {
            "stamps": metadata_dir,
            "deliveries": pending_dirs,
            "next_number": batch_numbers.stop,
        }
        files.create_json(self.spark, self._next_entry(), entry)
        self._journal.append(entry)

    def deliver(self) -> bool:
        """Move the next staged batch into the stream's input folder. Return False if there is none."""
        if folder := next(self._undelivered(), None):
            files.move(
                self.spark,
                f"{self._folder}/{folder}",
                f"{self._folder}/rows/{uuid.uuid4().hex}",
            )
        return folder is not None

    def _undelivered(self) -> Iterator[str]:
        batch_dirs = self._journal[-1]["deliveries"] if self._journal else []
        return (
            folder
            for folder in batch_dirs
            if files.exists(self.spark, f"{self._folder}/{folder}")
        )

    def _next_entry(self) -> str:
        return f"{self._folder}/run-{len(self._journal)}.json"

    def _plan_deliveries(self) -> tuple[DataFrame, range]:
        """Return the rows to stage, with their batch number in `delivery`, and the range of batch numbers."""
        order_column = F.col(self._order)
        order_type = self._schema[self._order].dataType
        if self._batches is None:
            first_batch = self._journal[-1]["next_number"] if self._journal else 0
            batched_df = self._rows.withColumn(
                "delivery", F.greatest(order_column, F.lit(0))
            ).where(f"delivery >= {first_batch}")
            return batched_df, range(
                first_batch, (batched_df.agg(F.max("delivery")).first()[0] or 0) + 1
            )
        boundary_flags = (
            F.when(order_column > F.lit(boundary).cast(order_type), 1).otherwise(0)
            for boundary in self._find_cuts()
        )
        return self._rows.withColumn("delivery", sum(boundary_flags, F.lit(0))), range(
            self._batches
        )

    def _find_cuts(self) -> list[str]:
        probabilities = [
            number / self._batches for number in range(1, self._batches + 1)
        ]
        quantiles = F.percentile_approx(
            self._order, probabilities, _QUANTILE_ACCURACY_PER_BATCH * self._batches
        )
        return (self._rows.agg(quantiles.cast("array<string>")).first()[0] or [])[:-1]

    def _refuse_late_rows(self) -> None:
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        delivered_df = reader.parquet(f"{self._folder}/rows").select(self._order)
        overlap_df = self._rows.select(self._order).where(
            F.col(self._order) <= delivered_df.agg(F.max(self._order)).first()[0]
        )
        if not overlap_df.isEmpty() and (
            late_row := overlap_df.distinct().subtract(delivered_df.distinct()).first()
        ):
            raise OutOfOrder(
                f"The row with {self._order} {late_row[0]} has come after later ones were processed."
            )


def replay(
    feeds: Sequence[ReplaySource], follow: Callable[..., StreamingQuery]
) -> None:
    """Finish any batches left by an interrupted run, then stage and deliver new data.

    `follow` starts a query on the sources' streams. The query runs only between deliveries, so it never reads
    a partially delivered batch.
    """
    for _ in _deliver_batches(feeds):
        query = follow(*(feed.stream() for feed in feeds))
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay_live(
    feeds: Sequence[ReplaySource], follow: Callable[..., StreamingQuery]
) -> None:
    """Like `replay`, but run a single query that keeps its state store open across all batches.

    `follow` also receives the trigger interval as `every`. On file systems without atomic folder renames, the
    query may read a partial batch, so its result must not depend on how rows are batched or ordered.
    """
    query = None
    try:
        for _ in _deliver_batches(feeds):
            query = query or follow(
                *(feed.stream() for feed in feeds), every=_IMMEDIATE_TRIGGER_INTERVAL
            )
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


def _deliver_batches(feeds: Sequence[ReplaySource]) -> Iterator[None]:
    """Stage and deliver batches, yielding whenever the streams need to catch up."""

    def deliver_all() -> Iterator[None]:
        while sum(feed.deliver() for feed in feeds):
            yield

    if all(feed.is_resumed for feed in feeds):
        yield
        yield from deliver_all()
    run_in_parallel(feeds[0].spark, ReplaySource.stage, feeds)
    yield from deliver_all()
