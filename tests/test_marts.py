import pytest

from ledgerlake import config
from ledgerlake.plans import marts, marts_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (marts.condominium_scorecard, marts_sql.CONDOMINIUM_SCORECARD),
    (marts.deal_facts_as_of, marts_sql.DEAL_FACTS_AS_OF),
])
def test_matches_reference_sql(spark, request, folder, fn, sql):
    lake = request.getfixturevalue(folder)
    assert_same(fn(spark, lake), duck(lake), sql)


def test_exports_join_by_token_and_hide_ids(spark, odd):
    residents, deals = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("residents", "property_transactions"))

    def export(key: bytes, tasks: int):
        folder = config.work_dir(spark, "export-test")
        marts.export_pseudonymised(residents.repartition(tasks), deals, key, folder)
        return [spark.read.parquet(f"{folder}/{t}") for t in ("residents", "property_transactions")]

    people, sold = export(b"made-up test key", 3)  # not a real credential
    again, _ = export(b"made-up test key", 1)
    other, _ = export(b"another made-up key", 1)
    assert people.columns == ["resident_token", "condominium_id", "registration_date", "extracted_at"]
    assert people.count() == residents.count() and sold.count() == deals.count()
    assert people.exceptAll(again).count() == 0
    tokens = people.select("resident_token").distinct()
    assert tokens.count() == residents.select("resident_id").distinct().count()
    assert tokens.join(other, "resident_token").count() == 0
    assert sold.where("resident_token is null").count() == deals.where("resident_id is null").count()
    assert sold.join(tokens, "resident_token").count() == deals.join(residents.select("resident_id").distinct(), "resident_id").count()
