"""Tests that byte-level BPE matches tiktoken's token IDs and decodes them losslessly."""

import hashlib
import struct
import unicodedata
from random import Random

import pytest
import regex
import tiktoken

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.bpe import SPLIT_PATTERN, ByteBpe
from tallyhouse.llm.corpus import load_multilingual_tokenizer, read_table
from tests.llm.corpora import documents, generate_text
from tests.support import create_dataframe, sort_rows, rows_of

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(tokenizer: ByteBpe):
    kwargs = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **kwargs).encode_ordinary


def assert_matches_tiktoken(spark, tokenizer: ByteBpe, texts: list[str | None]) -> None:
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    result_df = encoded_df.select(
        "doc_id", "ids", tokenizer.decode("ids"), tokenizer.round_trip("text")
    )
    encode = build_tiktoken_encoder(tokenizer)
    for (_, *stepwise, round_trip), text in zip(
        sorted(result_df.collect()), texts, strict=True
    ):
        assert (
            stepwise == list(round_trip) == [encode(text or ""), (text or "").encode()]
        )


def test_edge_case_texts_match_tiktoken(spark):
    rng = Random(0)
    chars = [char for char in map(chr, range(0x20000)) if unicodedata.name(char, "")]
    pool = [*" \t\n\r\x0b\x1c\x85\xa0\0aA1'▁" * 30, "'ll", "<unk>", "<|endoftext|>"]
    texts = [
        None,
        "",
        " ",
        "<unk>",
        "same",
        "same",
        "a" * 5000,
        generate_text(rng, 60_000),
    ]
    texts += [
        "".join(rng.choices(pool + rng.sample(chars, 300), k=200)) for _ in range(200)
    ]
    assert_matches_tiktoken(spark, load_multilingual_tokenizer(), texts)


def test_characters_newer_than_python_unicode_version_match_tiktoken(spark):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    samples = [
        f"{char}'s {char}1'll"
        for char in alphanumerics
        if unicodedata.category(char) == "Cn"
    ]
    texts = [
        " ".join(samples[start : start + 500]) for start in range(0, len(samples), 500)
    ]
    assert_matches_tiktoken(spark, load_multilingual_tokenizer(), texts)


def test_merges_leftmost_on_ties_and_uses_tokens_unreachable_by_merges(spark):
    tokenizer = ByteBpe(
        {**SINGLE_BYTES, b"aa": 300, b"ab": 290, b"aab": 280, b"xyz": 270}
    )
    assert_matches_tiktoken(spark, tokenizer, ["aaa", "aaab", "abaab", "xyz", "xyzxyz"])


def test_unknown_ids_decode_to_null(spark):
    ids_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([97, 255],), ([256],), ([None],)]
    )
    decoded_df = ids_df.select(ByteBpe(SINGLE_BYTES).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [b"", b"", b"a\xff", None, None]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_cli_writes_token_digests(spark, small_archive, tmp_path):
    encode = build_tiktoken_encoder(load_multilingual_tokenizer())
    expected = []
    for row in read_table(spark, small_archive, "documents").collect():
        ids = encode(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), row.text.encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    output_path = str(tmp_path / "digests")
    main(["token_digests", "--corpus", small_archive, "--output", output_path])
    assert rows_of(spark.read.parquet(output_path)) == sort_rows(expected)


def test_empty_table(spark):
    assert (
        documents(spark, []).select(ByteBpe(SINGLE_BYTES).encode("text")).collect()
        == []
    )
