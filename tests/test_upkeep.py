"""The register of transmitters and the erasure of a device."""

from __future__ import annotations

from conftest import normalize_rows
from sightline import schema as S
from sightline.plans.erasure import erase_device
from sightline.plans.register import TransmitterRegister
from sightline.session import new_run_folder
from sightline.sources.files import DataDir
from sightline.sources.tables import TargetTable


def test_register_from_single_deliveries_equals_one_built_at_once(spark, odd_dir):
    feed = DataDir(spark, odd_dir).gateway_feed()
    times = [r[0] for r in feed.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    at_once = TransmitterRegister(spark, new_run_folder(spark, "register"))
    at_once.update(feed, times[-1])
    stepwise = TransmitterRegister(spark, new_run_folder(spark, "register"))
    for until in (times[5], times[20], times[20], times[3], times[-1]):  # one again, and one too late
        stepwise.update(feed, until)
    expected = normalize_rows(at_once.read().collect())
    assert expected and normalize_rows(stepwise.read().collect()) == expected
    assert stepwise.loaded_at() == times[-1]


def test_update_reads_no_earlier_delivery(spark, sf0001):
    feed = DataDir(spark, sf0001).gateway_feed()
    register = TransmitterRegister(spark, new_run_folder(spark, "register"))
    register.update(feed, "2025-03-15")
    before = register.read().agg({"detections": "sum"}).first()[0]
    # The earlier deliveries are gone from the feed by now.
    register.update(feed.where("delivered_at > TIMESTAMP_NTZ '2025-03-15'"), "2025-03-16")
    new = feed.where("delivered_at > TIMESTAMP_NTZ '2025-03-15' AND delivered_at <= TIMESTAMP_NTZ '2025-03-16' "
                     "AND transmitterid IS NOT NULL AND timestamp IS NOT NULL").count()
    assert register.read().agg({"detections": "sum"}).first()[0] == before + new


def test_erasure_leaves_all_other_rows_and_can_be_repeated(spark, odd_dir):
    data, address = DataDir(spark, odd_dir), "C2A5D04E91B7 "
    sources = {"detections": data.detections(), "gateway_feed": data.gateway_feed()}
    folder, second = new_run_folder(spark, "erasure"), new_run_folder(spark, "erasure")
    for _ in range(2):  # repeated, as after a stop
        report = {r.table_name: r for r in erase_device(
            spark, sources, data.enriched_detections(), data.run_audit(), address, folder).collect()}
    assert report["detections"].erased > 0
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in (*sources, "run_audit")}
    target = TargetTable(spark, f"{folder}/enriched_detections").read()
    for name, before, after in [*((n, sources[n], written[n]) for n in sources),
                                ("enriched_detections", data.enriched_detections(), target)]:
        assert after.dtypes == before.dtypes and after.exceptAll(before).isEmpty()
        lost = before.exceptAll(after)
        assert lost.count() == report[name].erased
        assert sorted(r[0] for r in lost.select(S.TRANSMITTER).distinct().collect()) == report[name].spellings

    audit = written["run_audit"]
    fewer = data.run_audit().agg({"rows": "sum"}).first()[0] - audit.agg({"rows": "sum"}).first()[0]
    audited = data.enriched_detections().join(audit.select(audit.id.alias(S.RUN_ID)), S.RUN_ID, "left_semi")
    assert fewer == audited.where(f"lower(trim({S.TRANSMITTER})) = 'c2a5d04e91b7'").count()
    again = erase_device(spark, {n: written[n] for n in sources}, target, audit, address, second).collect()
    assert all(r.erased == 0 and r.spellings == [] for r in again)
    assert normalize_rows(spark.read.parquet(f"{second}/run_audit").collect()) == normalize_rows(audit.collect())
