"""Hash functions that are deterministic across runs and clusters."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, pmod, sha1, substring, xxhash64

_HEX_DIGITS_PER_WORD = 8
_WORDS_PER_DIGEST = 5


def sha1_modulo(text: Column, modulus: int) -> Column:
    """Return the full 160-bit SHA-1 digest of ``text`` modulo ``modulus`` (at most 2**31).

    The digest overflows Spark's numeric types, so it is reduced one 32-bit word at a time.
    """
    if not 0 < modulus <= 2**31:
        raise ValueError(f"modulus must lie between 1 and 2**31, not {modulus}")
    digest = sha1(text)
    remainder = lit(0)
    for index in range(_WORDS_PER_DIGEST):
        remainder = (remainder * 2**32 + _extract_digest_word(digest, index)) % modulus
    return remainder.cast("int")


def split_bucket(user_id: Column, item_id: Column, seed: int) -> Column:
    """Return a bucket from 0 to 99 determined only by the seed, user id and item id."""
    digest = sha1(concat_ws("|", lit(str(seed)), user_id, item_id))
    return (_extract_digest_word(digest, 0) % 100).cast("int")


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash columns evenly into ``n_buckets``. Unlike a random salt, this is stable on task retry."""
    return pmod(xxhash64(*cols), lit(n_buckets)).cast("int")


def _extract_digest_word(digest: Column, index: int) -> Column:
    hex_digits = substring(
        digest, index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD
    )
    return conv(hex_digits, 16, 10).cast("long")
