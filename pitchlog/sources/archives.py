"""Archive files that each hold one JSON array, plain or token-encrypted.

Array order is replay order and is kept as ``pos``. Plain archives may be of any size: see
:mod:`pitchlog.sources.json_split`. An encrypted archive is authenticated as a whole, so it must fit
in one task.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.sources.json_split import array_elements, body_pieces, file_pieces

def split_archives(archives: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(one row per element: archive, kind, pos, value; names of archives that are not JSON arrays)."""
    rows, bad = array_elements(body_pieces(archives, body))
    return rows, bad.withColumnRenamed("archive", "name")


def read_json_archives(archives: DataFrame) -> DataFrame:
    """One row per element of every archive whose body is a valid JSON array."""
    rows, _ = split_archives(archives)
    return rows


def split_archive_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """As ``split_archives``, for archive files on storage. Many tasks share a large file, which no task holds whole."""
    rows, bad = array_elements(file_pieces(spark, path))
    return rows, bad.withColumnRenamed("archive", "name")


def read_json_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Archive files as rows of (name, kind, body), each whole, for bodies that must be decrypted first."""
    raw = spark.read.option("wholetext", True).text(path)
    name = F.col("_metadata.file_path")
    kind = F.regexp_extract(name, r"([^/]+?)(?:\.json)?$", 1)
    return raw.select(name.alias("name"), kind.alias("kind"), F.col("value").alias("body"))


# Token layout: version byte 0x80, 8-byte time, 16-byte IV, AES-128-CBC
# ciphertext with PKCS7 padding, then a 32-byte HMAC-SHA256 of all before it.
TOKEN_VERSION = 0x80
_BLOCK = 64


def split_key(key: str | bytes) -> tuple[bytes, bytes]:
    """(signing key, encryption key) of a url-safe base64 key of 32 bytes."""
    raw = base64.urlsafe_b64decode(key if isinstance(key, bytes) else key.encode("ascii"))
    if len(raw) != 32:
        raise ValueError("the key must decode to 32 bytes")
    return raw[:16], raw[16:]


def _hmac_pads(signing_key: bytes) -> tuple[bytes, bytes]:
    k = signing_key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256(message: Column, signing_key: bytes) -> Column:
    """HMAC-SHA256 of a binary column, as two SHA-256 passes in the JVM."""
    inner_pad, outer_pad = _hmac_pads(signing_key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def decrypt_tokens(archives: DataFrame, key: str | bytes, body: str = "body") -> DataFrame:
    """Adds ``plain``: the decrypted text of each token, null when it fails authentication.

    The HMAC is checked before decryption; a wrong key, a changed byte or a
    bad version gives null. The key travels as a literal and so appears in
    query plans: build it from a secret store at run time, never in code.
    """
    signing, encryption = split_key(key)
    tok = F.unbase64(F.translate(F.trim(F.col(body)), "-_", "+/"))
    n = F.octet_length("_tok")
    signed = F.substring("_tok", 1, n - 32)
    mac = F.substring("_tok", n - 31, 32)
    ok = (
        (n >= 1 + 8 + 16 + 16 + 32)
        & (F.substring("_tok", 1, 1) == F.lit(bytes([TOKEN_VERSION])))
        & (mac == hmac_sha256(signed, signing))
    )
    iv_and_ct = F.substring("_tok", 10, n - 41)
    plain = F.when(ok, F.try_aes_decrypt(iv_and_ct, F.lit(encryption), F.lit("CBC"), F.lit("PKCS")).cast("string"))
    return archives.withColumn("_tok", tok).withColumn("plain", plain).drop("_tok")


def split_encrypted_archives(archives: DataFrame, key: str | bytes) -> tuple[DataFrame, DataFrame]:
    """(elements of authentic archives, names of archives rejected or not JSON arrays)."""
    dec = decrypt_tokens(archives, key)
    rows, bad = split_archives(dec.drop("body").withColumnRenamed("plain", "body"))
    return rows, bad
