"""Compute corpus-wide counts of each document's words or shingles without exploding them to rows.

Documents are partitioned into shards of bounded size. Each shard sends its distinct keys once, as
packed arrays, to the buckets that own them, and receives the totals in the same format. Nothing is
broadcast, and even a hot key reaches its bucket only once per shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod
from pyspark.sql.types import StructType

from areal.llm.arrays import lengths_to_offsets, pack, find_run_starts, unpack_buffers

SHARD_BYTES = 8 << 20
MESSAGE_SCHEMA = "bucket int, shard int, keys binary, counts binary"

_MIN_SHARD_BYTES = 256 << 10


def shard_count(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Return a shard count that caps shards near `shard_bytes` and fills partitions evenly."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_partitions = min(
        _get_num_partitions(texts), math.ceil(total_bytes / _MIN_SHARD_BYTES)
    )
    return num_partitions * math.ceil(total_bytes / shard_bytes / num_partitions)


def _get_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class ShardedCounter:
    """Aggregates counts across `shards` shards in a single request-response exchange.

    In `coarse` mode, only the 32 hash bits after the bucket prefix are sent and counts saturate at
    65,535. Hashes may then collide on a key, but all shards still get the same total for that key.
    """

    shards: int
    coarse: bool = False

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert 64-bit hashes to aggregation keys."""
        return hashes >> (64 - self.shards.bit_length() - self._shift)

    def messages(
        self, shard_id: int | None, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build messages that add `counts` to sorted `keys` and, given a shard, request totals."""
        key_type, count_type = self._types
        offsets = np.append(find_run_starts(keys >> self._shift), len(keys))
        counts = np.minimum(counts, np.iinfo(count_type).max).astype(count_type)
        return pa.table(
            {
                "bucket": (keys[offsets[:-1]] >> self._shift).astype(np.int32),
                "shard": pa.repeat(pa.scalar(shard_id, pa.int32()), len(offsets) - 1),
                "keys": pack(keys.astype(key_type), offsets),
                "counts": pack(counts, offsets),
            }
        )

    def exchange(
        self,
        texts: DataFrame,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        apply_totals: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        least: int = 1,
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Sum counts across shards, then call `apply_totals` on each shard's rows and responses.

        `count_keys` returns a shard's sorted keys and their counts, and `known` holds additional
        `messages`. Totals below `least` are not returned. Both passes reuse one shuffle of `texts`.
        """

        def build_requests(rows: pa.Table) -> pa.Table:
            return self.messages(rows["shard"][0].as_py(), *count_keys(rows))

        def build_responses(messages: pa.Table) -> pa.Table:
            return self._answers(messages, least)

        # Groups are few and large, so assign them round-robin; hash partitioning would cause skew.
        def partition_and_group(df: DataFrame, id_col: str) -> GroupedData:
            return df.repartitionById(
                min(self.shards, _get_num_partitions(df)), id_col
            ).groupBy(id_col)

        shard_id = pmod(F.hash("doc_id", "text"), lit(self.shards))
        shards = partition_and_group(texts.withColumn("shard", shard_id), "shard")
        requests_df = shards.applyInArrow(build_requests, MESSAGE_SCHEMA)
        if known is not None:
            requests_df = requests_df.unionByName(known)
        responses_df = partition_and_group(requests_df, "bucket").applyInArrow(
            build_responses, MESSAGE_SCHEMA
        )
        return shards.cogroup(partition_and_group(responses_df, "shard")).applyInArrow(
            apply_totals, schema
        )

    def totals(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Look up each key's total in `responses`, defaulting to zero."""
        key_type, count_type = self._types
        response_keys, offsets = unpack_buffers(responses["keys"], key_type)
        bucket_prefixes = (
            responses["bucket"].to_numpy().astype(np.uint64) << self._shift
        )
        index = pd.Index(response_keys | np.repeat(bucket_prefixes, np.diff(offsets)))
        return np.append(unpack_buffers(responses["counts"], count_type)[0], 0)[
            index.get_indexer(keys)
        ]

    @property
    def _shift(self) -> int:
        return 32 if self.coarse else 64 - self.shards.bit_length()

    @property
    def _types(self) -> tuple[type, type]:
        return (np.uint32, np.uint16) if self.coarse else (np.uint64, np.int64)

    def _answers(self, messages: pa.Table, least: int) -> pa.Table:
        key_type, count_type = self._types
        keys, offsets = unpack_buffers(messages["keys"], key_type)
        codes = pd.factorize(keys)[0]
        totals = np.bincount(
            codes, unpack_buffers(messages["counts"], count_type)[0]
        ).astype(np.int64)
        totals = np.minimum(totals, np.iinfo(count_type).max).astype(count_type)[codes]
        is_requested = np.repeat(
            messages["shard"].is_valid().to_numpy(), np.diff(offsets)
        )
        response_mask = is_requested & (totals >= least)
        offsets = lengths_to_offsets(response_mask)[offsets]
        responses = messages.select(["bucket", "shard"])
        responses = responses.append_column("keys", pack(keys[response_mask], offsets))
        responses = responses.append_column(
            "counts", pack(totals[response_mask], offsets)
        )
        return responses.filter(np.diff(offsets) > 0)
