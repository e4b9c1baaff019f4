"""Assign index shards to tasks evenly, in waves of increasing size."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tillworks.llm.common.batches import lengths_to_offsets
from tillworks.llm.search.postings import SHARD_BITS
from tillworks.runtime.session import get_shuffle_partitions


@dataclass(frozen=True)
class ShardNumbers:
    """Contiguous global numbering for shards, whose IDs are only sequential within their input partition.

    `firsts` holds the number of each partition's first shard, followed by the total shard count.
    """

    firsts: np.ndarray

    @classmethod
    def of(cls, shards: DataFrame) -> "ShardNumbers":
        """Build the numbering from a DataFrame with one row per `shard`."""
        shard_counts = dict(
            shards.groupBy(F.shiftright("shard", SHARD_BITS)).count().collect()
        )
        return cls(
            lengths_to_offsets(
                [
                    shard_counts.get(partition, 0)
                    for partition in range(max(shard_counts, default=0) + 1)
                ]
            )
        )

    @property
    def all(self) -> range:
        """The range of all shard numbers."""
        return range(self.firsts[-1])

    def waves(self, growth_factor: int) -> list[range]:
        """Split the shard numbers into ranges that each multiply the cumulative count by about `growth_factor`."""
        ends = [len(self.all)]
        while ends[0] >= growth_factor:
            ends.insert(0, ends[0] // growth_factor)
        return [range(*bounds) for bounds in pairwise([0, *ends])]

    def tasks(
        self, wave: range, group_size: int, postings: DataFrame, queries: DataFrame
    ) -> PandasCogroupedOps:
        """Cogroup each query `block` with its posting lists from each group of the wave's shards.

        Group sizes differ by at most one shard. Groups are partitioned round-robin, since hashing would cause skew.
        """
        num_partitions = get_shuffle_partitions(postings.sparkSession)
        num_groups = max(
            math.ceil(len(wave) / group_size), min(len(wave), num_partitions), 1
        )
        partition_offset = F.from_json(F.lit(str(self.firsts.tolist())), "array<long>")[
            F.shiftright("shard", SHARD_BITS)
        ]
        # The ID range filter is pushed down to the file scan, so a wave reads only its own part of the index.
        wave_postings = postings.where(
            F.col("shard").between(self._id_of(wave.start), self._id_of(wave.stop) - 1)
        )
        sides = [
            wave_postings.withColumn(
                "task",
                (partition_offset + F.col("shard") % (1 << SHARD_BITS)) % num_groups,
            ),
            queries.withColumn(
                "task", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
            ),
        ]
        task_id = (F.col("block") * num_groups + F.col("task")).cast("int")
        left, right = (
            side.withColumn("task", task_id).repartitionById(num_partitions, "task")
            for side in sides
        )
        return left.groupBy("task").cogroup(right.groupBy("task"))

    def _id_of(self, shard_number: int) -> int:
        partition = int(self.firsts.searchsorted(shard_number, "right")) - 1
        return (partition << SHARD_BITS) + shard_number - int(self.firsts[partition])
