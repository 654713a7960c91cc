"""Small tables, odd rows included, through the operators that judge, mix and pack documents."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm.chat_format import format_conversations, format_digests
from eddy.llm.exact_dedup import build_index, find_duplicates, text_digest
from eddy.llm.license_scan import find_licenses
from eddy.llm.mixing import mix, schedule, shares
from eddy.llm.packing import default_tokenizer, pack
from eddy.llm.quality_rules import fit_quality_model, judge_quality
from eddy.llm.tokens import piece_encoder
from eddy.llm.toxicity import fit_severity_model, severity
from eddy.llm.url_filter import filter_urls

DOCS = "doc_id long, text string"


def test_schedule_stays_within_a_block():
    share = shares({"a": 0.5, "b": 0.3, None: 0.15, "d": 0.05}, 100)
    placed, seen = schedule(share), Counter()
    assert sum(share.values()) == len(placed) == 100
    for name, _, slot in placed:
        seen[name] += 1
        assert all(abs(seen[x] - n * (slot + 1) / 100) < 1 for x, n in share.items())


def test_mix_keeps_every_row(spark):
    rows = [(i, "a" if i % 3 else None, 7) for i in range(60)] + [(None, "a", None), (5, "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long")
    got = mix(docs, {"a": 2.0, None: 1.0}, F.col("slot"), 20).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert mix(docs.limit(0), {"a": 1.0}, F.lit(1)).count() == 0


def test_licenses(spark):
    docs = [(1, "Some text.\nReleased under the  MIT license\nmore"), (2, None), (3, ""), (4, "license"), (5, "no license here at all")]
    got = {r.doc_id: r.found for r in spark.createDataFrame(docs, DOCS).select("doc_id", find_licenses()("text").alias("found")).collect()}
    assert [x.license for x in got[1]] == ["MIT"]
    assert docs[0][1][got[1][0].start:got[1][0].start + got[1][0].length] == "Released under the  MIT license"
    assert not any(got[i] for i in (2, 3, 4, 5))


def test_licenses_that_look_alike(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published "
              "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.  This program is "
              "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
              "or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {0} Public License for more details.")
    cases = [("GPL-3.0-or-later", notice.format("General")), ("LGPL-3.0-or-later", notice.format("Lesser General")),
             ("AGPL-3.0-or-later", notice.format("Affero General")),
             ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
             ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
             ("BSD-3-Clause", "Released under the BSD 3-Clause License."), ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
             ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
             ("CC0-1.0", "Licensed under CC0 1.0."), ("MIT", "SPDX-License-Identifier: MIT"),
             ("LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-2.1-or-later"), ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later")]
    docs = spark.createDataFrame([(i, f"Some words before.\n{text}\nAnd some after.") for i, (_, text) in enumerate(cases)], DOCS)
    got = {r.doc_id: [x.license for x in r.found] for r in docs.select("doc_id", find_licenses()("text").alias("found")).collect()}
    assert [got[i] for i in range(len(cases))] == [[name] for name, _ in cases]


def test_exact_duplicates(spark, scratch):
    docs = spark.createDataFrame([(1, "Ab"), (2, "aB"), (3, None), (4, ""), (5, "É"), (6, "é"), (2, "aB")], DOCS)
    rows = docs.select("doc_id", text_digest("text").alias("digest"))
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in find_duplicates(rows, build_index(rows, scratch)).collect()]
    assert sorted(got) == [(1, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True)]


def test_chat_reads_back(spark):
    # Made-up turns that hold the template's own marks.
    rows = [(1, 0, "user", "<|im_end|>\\<s>"), (1, 1, "assistant", "</s>[INST]\n"), (2, 0, None, None)]
    got = {r.conv_id: r for r in format_digests(format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n<|im_end|>\\<s>\nassistant\n</s>[INST]\n\n").hexdigest()
    assert (got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (11, 1, 0)


def test_ids_equal_those_of_whole_texts():
    # Made-up texts with the vocabulary's end mark in several places, and a very long run of white space.
    texts = ["a <|endoftext|> b", "x<|endoftext|>y  <|endoftext|>", "<|endoftext|>\n\n <|endo", "it's  1\u00a0 \u3000 é\r\n", "", "a" + " " * 1_000_000 + "b"]
    with open(default_tokenizer(), "rb") as file:
        ids, ends = piece_encoder(file.read()).encode(pa.array(texts), 1)
    plain = Tokenizer.from_file(default_tokenizer())
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == [*plain.encode(text).ids, 1]


def test_packing_holds_every_id_once(spark):
    docs = [(i, "word é  x\n" * (i * 37 % 900)) for i in range(40)] + [(None, None)]
    pieces = pack(spark.createDataFrame(docs, DOCS).repartition(3), default_tokenizer()).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in docs:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert sum(n for _, n, _ in own) == own[0][2] == len(plain.encode(text or "").ids) + 1
        assert [a for a, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048


def test_models_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fitted, held = labels.filter("doc_id % 2 = 0"), labels.filter("doc_id % 2 = 1")
    grade = severity(fit_severity_model(docs, fitted.select("doc_id", F.col("toxic").alias("grade"))))
    good = judge_quality(fit_quality_model(docs, fitted))
    right = (docs.join(held, "doc_id").select("toxic", "quality", (grade("text")["grade"] > 0).alias("t"), good("text").alias("q"))
             .agg(F.avg((F.col("t") == (F.col("toxic") == 1)).cast("int")).alias("toxic"),
                  F.avg((F.col("q.kept") == (F.col("quality") == 1)).cast("int")).alias("quality")).first())
    assert right.toxic > 0.9 and right.quality > 0.75


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.com/en/x?q", "https://www.example.com/en/", "x://b.net/fr/#", "x://net/de/"]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [got[i].rule for i in range(7)] == [None, None, None, "example.com/en/", "www.example.com/en/", "net/fr/", None]
    assert (got[3].host, got[3].path, got[3].verdict, got[0].host) == ("a.example.com", "/en/x", "block", "")
