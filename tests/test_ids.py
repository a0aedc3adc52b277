"""Tests for hashed keys, dense keys and the hash-based train/test split."""

import hashlib

import pytest
from pyspark.sql.functions import col

from shelfwise.functions.hashing import sha1_modulo
from shelfwise.operators import ids
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, split
from shelfwise.plans.inputs import clean_log
from tests.comparing import assert_rows_equal, create_df, to_sorted_rows, settings
from tests.small_site import BOOKS

IDS_SCHEMA = "user_id string, item_id string"


def test_hashed_keys_match_known_values(spark):
    df = create_df(
        spark, [("101", "000000001X"), ("125", "café"), ("908", "café")], IDS_SCHEMA
    )
    keys = df.select(ids.hashed_key(USERS), ids.hashed_key(ITEMS, quote_items=False))
    assert_rows_equal(keys, [(754687, 1650195), (733661, 57011415), (733661, 57011415)])
    assert df.select(ids.hashed_key(ITEMS)).first()[0] == 46428531


@pytest.mark.parametrize("modulus", [1, 97, 2**31])
def test_sha1_modulo_uses_full_digest(spark, modulus):
    df = create_df(spark, [(text,) for text in BOOKS], "text string")
    assert_rows_equal(
        df.withColumn("key", sha1_modulo(col("text"), modulus)),
        [
            (text, int(hashlib.sha1(text.encode()).hexdigest(), 16) % modulus)
            for text in BOOKS
        ],
    )


def test_split_is_independent_of_partitioning_and_other_rows(spark, sample_dir):
    log = clean_log(spark, sample_dir).select(*CELL_KEYS)
    full_split = set(to_sorted_rows(split(log)))
    assert set(to_sorted_rows(split(log.repartition(5).limit(300)))) <= full_split
    assert 0.76 < sum(row[-1] == "train" for row in full_split) / len(full_split) < 0.84
    assert set(to_sorted_rows(split(log, seed=12))) != full_split


def test_dense_keys_are_contiguous_across_partitions_and_round_trip(spark, odd_dir):
    log = clean_log(spark, odd_dir).select("seq", *CELL_KEYS)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dictionary = ids.build_dense_dictionary(log)
    for axis in ("user", "item"):
        keys = sorted(
            key
            for row_axis, _, key, _ in to_sorted_rows(dictionary)
            if row_axis == axis
        )
        assert keys == list(range(len(keys)))
    decoded = ids.decode(ids.encode(log, dictionary), dictionary)
    assert_rows_equal(decoded.select("seq", *CELL_KEYS), to_sorted_rows(log))
