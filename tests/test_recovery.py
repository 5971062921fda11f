"""Messages with loose JSON are mended, whatever mix of faults they have, and stored."""

from __future__ import annotations

import itertools
import json

from pyspark.sql import functions as F

from brandflow.functions.loose_json import with_mended_object
from brandflow.operators.membership import possible_matches
from brandflow.plans import jobs, queries

from brute_force import decoded, distinct_messages, kind, objects


def mended(spark, texts):
    rows = with_mended_object(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"))
    return [(r.faults, r.document) for r in rows.orderBy("i").collect()]


def test_every_mix_of_faults(spark):
    # Loose JSON made up for this test: each fault with the text it adds or changes.
    values = {"quotes": (r"""'it\'s "so" \\ {'""", r'''"it's \"so\" \\ {"'''), "non_number": ("-Infinity", "null")}
    texts, expected = [], []
    for n in range(5):
        for faults in itertools.combinations(["bom", "non_number", "quotes", "trailing"], n):
            loose = [values[f][0] if f in faults else "1.50" for f in values]
            mend = [values[f][1] if f in faults else "1.50" for f in values]
            shape = '{{ "a" : [%s, {{"NaN":"it\'s"}}],\n"b":%s}}'.replace("{{", "{").replace("}}", "}")
            texts.append(("﻿" if "bom" in faults else "") + " \n" + shape % tuple(loose) + (" } 'x" if "trailing" in faults else "\t"))
            expected.append((list(faults), shape % tuple(mend)))
    assert mended(spark, texts) == expected
    assert all(isinstance(json.loads(document), dict) for _, document in expected)


def test_what_is_not_one_object_stays_rejected(spark):
    texts = [
        None, "", " ", "[{'a':1}]", "'a'", "NaN", "{'a':1", "{'a':1]", "{a:1}", "{NaN:1}", '{"a":1NaN}', '{"a":NaNa}', "{'a':+Infinity}",
        "x{'a':1}", " ﻿{}", "{'a':'b\nc'}", r"{'a':'\x'}", '{"a":1,}', "{'a':01}", "{'a' 1}", "{'a':'b}", "/**/{}",
    ]  # fmt: off
    assert mended(spark, texts) == [(None, None)] * len(texts)


def test_long_and_deep_objects(spark):
    deep = "{'a':" * 60 + "1" + "}" * 60
    wide = "{" + ",".join(f"'k{i}':'{i}'" for i in range(5000)) + "}"
    assert [document for _, document in mended(spark, [deep, wide])] == [deep.replace("'", '"'), wide.replace("'", '"')]


def test_recovered_messages_join_the_collection_once(spark, small, odd, scratch):
    for folder in (small, odd):
        rejected = {m for m, r in distinct_messages(folder).items() if kind(decoded(r)) != "object"}
        topic = queries.topic(spark, folder)
        paths = [f"{scratch}/{'odd' if folder is odd else 'small'}-{name}" for name in ("collection", "rejects")]
        ingested = jobs.ingest(spark, topic, *paths).count()
        rows = jobs.recover(spark, topic, *paths).collect()
        assert {r.message_id for r in rows} == rejected and len(rows) == len(rejected)
        found = {r.message_id: r.document for r in rows if r.document is not None}
        assert found and all(isinstance(json.loads(text), dict) for text in found.values())
        assert all(r.faults == sorted(set(r.faults)) and r.faults for r in rows if r.document is not None)
        stored = spark.read.parquet(paths[0])
        taken = spark.read.parquet(paths[1]).where("error.errorCode = 'CONSTRAINT_VIOLATION'").select("message_id")
        assert {r.message_id: r.raw for r in stored.where(F.col("message_id").isin(*found)).collect()} == {
            m: text for m, text in found.items() if m not in {r.message_id for r in taken.collect()}
        }
        sizes = [spark.read.parquet(p).count() for p in paths]
        jobs.recover(spark, topic, *paths)
        assert [spark.read.parquet(p).count() for p in paths] == sizes and sizes[0] > ingested


def test_ingest_continues_into_a_collection(spark, small, odd, scratch):
    for folder in (small, odd):
        docs = queries.snapshots(spark, folder)
        newest = docs.agg(F.max("snapshot")).first()[0]
        rows = docs.select("message_id", "_id", "snapshot").collect()
        stored, taken = {r.message_id for r in rows}, {r._id for r in rows if r.snapshot == newest}
        expected = {}
        for message, (r, doc) in sorted(objects(folder).items(), key=lambda x: (x[1][0]["publish_time"], x[0])):
            supplied = doc.get("_id") if isinstance(doc.get("_id"), str) else None
            if message in stored:
                expected[message] = "already_stored"
            elif supplied in taken:
                expected[message] = "id_taken"
            else:
                expected[message] = "stored"
                taken |= {supplied} - {None}
        known = docs.select("message_id", "_id", (F.col("snapshot") == newest).alias("current"))
        paths = [f"{scratch}/{'odd' if folder is odd else 'small'}-{name}" for name in ("more", "refused")]
        run = lambda: jobs.continue_ingest(spark, known, queries.topic(spark, folder), *paths).collect()
        found = run()
        assert {r.message_id: r.outcome for r in found} == expected and len(found) == len(expected)
        ids = [r._id for r in found if r.outcome == "stored"]
        assert len(set(ids)) == len(ids) == spark.read.parquet(paths[0]).count() > 0
        assert all((r._id is None) == (r.outcome != "stored") for r in found)
        again = {r.message_id: r.outcome for r in run()}
        assert again == {m: "already_stored" if o == "stored" else o for m, o in expected.items()}
        assert spark.read.parquet(paths[0]).count() == len(ids)
        assert spark.read.parquet(paths[1]).count() == list(expected.values()).count("id_taken")


def test_possible_matches_miss_none(spark):
    table = spark.range(-5000, 5000).selectExpr("id", "cast(id % 7 as string) as part", "'x' as other")
    wanted = table.where("id % 100 = 3").select("id", "part")
    likely = possible_matches(table, wanted, "id", "part")
    assert likely.columns == table.columns and likely.count() < 200
    assert likely.join(wanted, ["id", "part"]).count() == wanted.count()
    assert possible_matches(table, wanted.limit(0), "id").count() == 0
