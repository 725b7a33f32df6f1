"""A size-bounded Bloom filter for pruning non-matching rows before a join.

It represents roughly a hundred times as many keys as a broadcast table of the same size. It has no
false negatives, but its false positive rate grows as it fills. An exact check must therefore follow,
and the filter's size affects only the cost of that check.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

# Session config for the maximum filter size in bytes, regardless of the number of keys.
BLOOM_FILTER_BYTES_CONF = "spark.cdcmart.llm.sieveBytes"
_DEFAULT_BLOOM_FILTER_BYTES = 32 << 20

# A page is the size of a Spark bitmap. All of a key's bits are in one page, at the key modulo each prime.
_PAGE_BYTES = 4096
_PRIMES = (32653, 32687, 32693, 32707, 32713, 32717, 32719, 32749)
_BITS_PER_PROBE = 8


@dataclass(frozen=True)
class PagedBloomFilter:
    """A Bloom filter stored as up to `size` (`page`, `bitmap`) rows. If `pages` is None, every key passes."""

    pages: DataFrame | None
    size: int
    primes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_probes: int = 2) -> PagedBloomFilter:
        """Build a filter on a 64-bit hash `key` of a materialized DataFrame.

        Below the size limit, each probe rejects about seven in eight absent keys.
        """
        max_bytes = int(
            df.sparkSession.conf.get(
                BLOOM_FILTER_BYTES_CONF, str(_DEFAULT_BLOOM_FILTER_BYTES)
            )
        )
        primes = _PRIMES[:n_probes]
        n_bits = df.count() * n_probes
        n_pages = max(
            min(
                math.ceil(n_bits * _BITS_PER_PROBE / (8 * _PAGE_BYTES)),
                max_bytes // _PAGE_BYTES,
            ),
            1,
        )
        if n_bits > 8 * max_bytes:
            return cls(None, n_pages, primes)
        bit_positions = explode(array(*(pmod(key, prime) for prime in primes)))
        set_bits = df.select(
            pmod(key, n_pages).alias("page"), bit_positions.alias("place")
        )
        return cls(
            set_bits.groupBy("page").agg(bitmap_construct_agg("place").alias("bitmap")),
            n_pages,
            primes,
        )

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key might be in the filter, without shuffling them."""
        return df if self.pages is None else self._probe(df, key, "left_semi")

    def stopped(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.limit(0) if self.pages is None else self._probe(df, key, "left_anti")

    def for_tasks(
        self, exit_stack: ExitStack | None = None
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a NumPy function for use in tasks that gives the indices of the keys passing the filter.

        If `exit_stack` is given, the function is valid only until it closes, which destroys the broadcast.
        """
        if self.pages is None:
            return lambda keys: np.arange(len(keys))
        bitmaps = np.zeros((self.size, _PAGE_BYTES), np.uint8)
        primes = self.primes
        for page, bitmap in self.pages.collect():
            bitmaps[page] = np.frombuffer(bitmap, np.uint8)
        bitmaps_bc = self.pages.sparkSession.sparkContext.broadcast(bitmaps)
        if exit_stack is not None:
            exit_stack.callback(bitmaps_bc.destroy)

        def probe_keys(keys: np.ndarray) -> np.ndarray:
            indices = np.arange(len(keys))
            keys = keys.view(np.int64)
            for prime in primes:
                bit_positions = keys % prime
                is_set = (
                    bitmaps_bc.value[keys % len(bitmaps_bc.value), bit_positions >> 3]
                    >> (bit_positions & 7)
                ) & 1 == 1
                indices, keys = indices[is_set], keys[is_set]
            return indices

        return probe_keys

    def _probe(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        condition = pmod(key, self.size) == self.pages["page"]
        for prime in self.primes:
            bit_position = pmod(key, prime).cast("int")
            byte = substr(self.pages["bitmap"], shiftright(bit_position, 3) + 1, lit(1))
            condition &= (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), bit_position % 8) == 1
            )
        return df.join(broadcast(self.pages), condition, how)


def join_by_id(
    docs: DataFrame, findings: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join `docs` to materialized `findings` (inner, left, semi or anti). `condition` must require equal `doc_id`.

    Only documents that pass a Bloom filter of the findings' ids are shuffled; the rest cannot match.
    Alias both sides to disambiguate their columns in the result.
    """

    def hash_doc_id(df: DataFrame) -> Column:
        return xxhash64(df["doc_id"].cast("bigint"))

    bloom_filter = PagedBloomFilter.of(findings, hash_doc_id(findings))
    joined = bloom_filter.passing(docs, hash_doc_id(docs)).join(
        findings, condition, how
    )
    return joined.union(
        bloom_filter.stopped(docs, hash_doc_id(docs)).join(
            findings.limit(0), condition, how
        )
    )
