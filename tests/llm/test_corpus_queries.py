"""Digests of the corpus jobs against plain loops over a small table with nulls, repeats and odd texts."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tasteflow.llm import queries

TEXTS = [None, "", "  \n\t", "One two three", "one TWO three", *[f"Shared line \nown {i} words here\n" for i in range(11)], "ünï 日本 a b c d e", "a  b\x0bc d e f", "word " * 2000]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module", params=["full", "empty"])
def corpus(spark, request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = TEXTS if request.param == "full" else []
    spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder, [t or "" for t in texts]


def _rows(found, *columns):
    return sorted(map(tuple, found.select(*columns).collect()))


def test_lines_found_in_ten_documents_are_dropped(spark, corpus):
    folder, texts = corpus

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    held = Counter(k for t in texts for k in {key(line) for line in t.split("\n")})
    expected = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert _rows(queries.drop_repeated_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_fingerprints_and_groups(spark, corpus):
    folder, texts = corpus
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(prints)))
    for _ in prints:
        groups = [min(groups[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    expected = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))]
    assert _rows(queries.group_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_stored_token_ids(spark, corpus):
    folder, texts = corpus
    whole, start, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert _rows(queries.write_token_ids(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected
