"""The stages of the corpus pipeline, one after another, on made-up documents."""

from __future__ import annotations

import random
import re
import uuid

import corpus_pipeline
from starling.llm.storage import stored

#: Made up for the test.
SECRET = 'api_key = "Zx81kQ0vLr72MnTq55Wd"'


def test_every_stage_takes_effect(spark, scratch_dir):
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(900)]

    def text(extra=""):
        return " ".join([*draw.choices(words, k=draw.randint(40, 120)), extra, *draw.choices(words, k=20)])

    rows = [(i, text(), "en", f"s{i % 3}") for i in range(240)]
    toxic = {i for i in range(240, 300)}
    rows += [(i, text("you worthless idiot and pathetic loser"), "en", "s0") for i in toxic]
    rows += [(i, rows[7][1] + " again" * (i % 2), "en", "s1") for i in range(300, 306)]
    rows += [(i, text(SECRET), "en", "s2") for i in range(306, 312)]
    rows += [(312, None, None, None), (313, "", "en", "s0")]
    tables = f"{scratch_dir}/{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tables}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")

    docs, after = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), name)
        after[name] = docs.collect()
    assert list(after) == ["toxicity", "near_duplicates", "secrets", "source_mix", "packing"]

    assert {r.doc_id for r in after["toxicity"]} == set(range(314)) - toxic
    # One of each group stays: the copies of document 7, and one of the two empty texts.
    assert {r.doc_id for r in after["near_duplicates"]} == set(range(313)) - toxic - set(range(300, 306))
    masked = {r.doc_id: r.text for r in after["secrets"]}
    assert masked.keys() == {r.doc_id for r in after["near_duplicates"]}
    assert all("Zx81" not in (t or "") for t in masked.values()) and sum("[SECRET]" in (t or "") for t in masked.values()) == 6

    taken = dict.fromkeys(("s0", "s1", "s2"), 0)
    for r in after["source_mix"]:
        taken[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    # Three sources of much the same size: the first two at weights 5 and 2, the first at its limit of two.
    size = sum(len(t.split()) for i, t in masked.items() if t and i % 3 == 0 and i < 240)
    assert taken["s0"] > 1.9 * size and taken["s1"] > 1.4 * taken["s2"]

    ends = {}
    for r in sorted(after["packing"], key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and sum(ends.values()) > 0.9 * 2048 * (len(ends) - 1)
