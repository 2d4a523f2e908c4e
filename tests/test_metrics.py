"""Envelope decoding, projections, scrape shaping and topic routing."""

import json


from vigil.plans.scrape import route_topics, tag_filter, to_samples
from vigil.sources.envelopes import decode_envelope, decode_name_time, project_measurement, topic_projection

RAW = "topic string, value string"


def raw(spark, values, topic="overcloud_disk"):
    return spark.createDataFrame([(topic, v) for v in values], RAW)


def test_bad_records_are_rows_of_nulls(spark):
    # Made-up corrupt broker payloads for the test.
    out = project_measurement(raw(spark, ["junk", None, "[1,2]", '{"name":"disk",']), "disk").collect()
    assert len(out) == 4 and all(all(v is None for v in r) for r in out)


def test_types_rounding_and_missing_members(spark):
    v = json.dumps({"name": "disk", "timestamp": 1704067200, "tags": {"host": "w1"},
                    "fields": {"used_percent": 71.125, "extra": 1}})
    r = project_measurement(raw(spark, [v]), "disk").collect()[0]
    assert (r["host"], r["name"], r["used_percent"]) == ("w1", "disk", 71.13)
    v2 = json.dumps({"name": "diskio", "timestamp": 1704067200, "tags": {"name": "sda"},
                     "fields": {"io_time": "5", "writes": 2.5, "read_time": 7}})
    r2 = project_measurement(raw(spark, [v2]), "diskio").collect()[0]
    assert (r2["device_name"], r2["io_time"], r2["writes"], r2["read_time"], r2["reads"]) == \
        ("sda", None, None, 7, None)


def test_temperature_reads_decimals(spark):
    vals = [json.dumps({"name": "temp", "timestamp": 1, "tags": {}, "fields": {"temp": t}}) for t in (41.5, 41)]
    assert [r["temp"] for r in project_measurement(raw(spark, vals), "temp").collect()] == [41.5, 41.0]


def test_scrape_and_route_round_trip(spark):
    vals = [json.dumps({"name": "disk", "timestamp": 1704067200, "tags": {"device": "sda1", "job": "x"},
                        "fields": {"used": 5, "free": "NaN", "pct": 1.5}}),
            json.dumps({"name": "disk", "timestamp": 1704067200, "tags": {"device": "vda"},
                        "fields": {"used": 1}})]
    dec = decode_envelope(raw(spark, vals))
    samples = to_samples(tag_filter(dec, "disk", "device", "sd*")).collect()
    assert sorted((r["name"], r["value"]) for r in samples) == [("disk_pct", 1.5), ("disk_used", 5.0)]
    assert samples[0]["labels"] == {"device": "sda1", "exported_job": "x", "job": "telegraf"}
    routed = route_topics(dec, "overcloud").collect()
    assert {r["topic"] for r in routed} == {"overcloud_disk"}
    back = decode_envelope(spark.createDataFrame([(r["topic"], r["value"]) for r in routed], RAW))
    orig = sorted((r["name"], r["timestamp"], sorted(r["tags"].items()),
                   sorted((k, float(v) if v != "NaN" else v) for k, v in r["fields"].items())) for r in dec.collect())
    again = sorted((r["name"], r["timestamp"], sorted(r["tags"].items()),
                    sorted((k, float(v) if v != "NaN" else v) for k, v in r["fields"].items())) for r in back.collect())
    assert orig == again


def test_field_and_tag_filters(spark):
    from vigil.plans.scrape import field_filter, tag_filter
    vals = [json.dumps({"name": "disk", "timestamp": 1, "tags": {"device": d}, "fields": f})
            for d, f in (("sda1", {"used": 1, "free": 2}), ("sdb", {"free": 2}), ("loop0", {"used": 3}))]
    dec = decode_envelope(raw(spark, vals))
    kept = field_filter(tag_filter(dec, "disk", "device", include=["sd*"], exclude=["sdb*"]), {"disk": ["used"]})
    out = kept.collect()
    assert len(out) == 1 and out[0]["fields"] == {"used": "1"}


def test_only_a_json_string_is_a_name(spark):
    vals = ['{"name":5,"timestamp":1,"tags":{},"fields":{}}', '{"name":"disk","timestamp":1,"tags":{},"fields":{}}',
            '{"name":{"a":1},"timestamp":1}']
    assert [r["name"] for r in decode_envelope(raw(spark, vals)).collect()] == [None, "disk", None]
    assert [r["name"] for r in project_measurement(raw(spark, vals), "disk").collect()] == [None, "disk", None]


def test_text_after_the_object_and_numeric_tags(spark):
    good = '{"name":"disk","timestamp":1,"tags":{"host":"h"},"fields":{"used_percent":1.5}}'
    vals = [good, good + " junk", good + "," + good, good.replace('"h"', "5"), "  " + good + "\n"]
    out = project_measurement(raw(spark, vals), "disk").collect()
    assert [(r["name"], r["host"]) for r in out] == [("disk", "h"), (None, None), (None, None), ("disk", None), ("disk", "h")]
    assert [r["name"] for r in decode_envelope(raw(spark, vals)).collect()] == ["disk", None, None, "disk", "disk"]


def test_numbers_stay_as_written(spark):
    # Made-up envelopes: number forms, numbers inside strings and names, and broken ones.
    values = ['{"fields":{"a":1.50,"b":1e5,"c":"x 7","d": -2 ,"e":[1.0,{"f":2.50}],"9k":3},"name":"5 x","timestamp":1777852800,"tags":{"ip":"10.0.0.1"}}',
              '{"name":5,"timestamp":"1777852800","fields":{}}', '{"name":"n","timestamp":17.5}', '{"fields":{"a":017}}', '{"fields":{"a":1.2.3}}',
              '{"name":"q\\"1","fields":{"a":-}}', '{"name":"n"} 5', '{"name":"q\\"1,2"}', "5"]
    rows = {r.value: r for r in decode_envelope(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    first = rows[values[0]]
    assert first.fields == {"a": "1.50", "b": "1e5", "c": "x 7", "d": "-2", "e": '[1.0,{"f":2.50}]', "9k": "3"}
    assert first.name == "5 x" and first.tags == {"ip": "10.0.0.1"} and first.timestamp is not None
    assert [(rows[v].name, rows[v].timestamp, rows[v].fields) for v in values[1:]] == [
        (None, None, {}), ("n", None, None), *[(None, None, None)] * 4, ('q"1,2', None, None), (None, None, None)]


def test_each_envelope_is_parsed_once(spark):
    raw = spark.createDataFrame([("{}", "overcloud_mem")], "value string, topic string")
    for found in (decode_envelope(raw), decode_name_time(raw), topic_projection(raw, "overcloud_mem")):
        kept = found.filter("name is not null and timestamp is not null")
        assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
