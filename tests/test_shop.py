import pytest

from keelson.operators.quality import QualityCheckError
from keelson.plans import shop
from oracle import assert_same_rows


def test_client_spending(spark, sf):
    df = shop.client_spending(spark, sf)
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "bigint"]
    assert_same_rows(df, sf, shop.EXPECTED_CLIENT_SPENDING_SQL)


def test_item_purchase(spark, sf):
    assert_same_rows(shop.item_purchase(spark, sf), sf, shop.EXPECTED_ITEM_PURCHASE_SQL)


def test_segment_purchase(spark, sf):
    assert_same_rows(shop.segment_purchase(spark, sf), sf, shop.EXPECTED_SEGMENT_PURCHASE_SQL)


def test_shop_extract_checks(spark, sf):
    assert_same_rows(shop.shop_extract_checks(spark, sf), sf, shop.EXPECTED_SHOP_EXTRACT_CHECKS_SQL)


def test_extract_checks_stop_the_load_on_odd_rows(spark, odd):
    report = shop.shop_extract_checks(spark, odd, fail_on_error=False)
    assert_same_rows(report, odd, shop.EXPECTED_SHOP_EXTRACT_CHECKS_SQL)
    with pytest.raises(QualityCheckError) as err:
        shop.shop_extract_checks(spark, odd)
    assert "client_name_not_null" in str(err.value)


@pytest.mark.parametrize("name,sql", [
    ("client_spending", shop.EXPECTED_CLIENT_SPENDING_SQL),
    ("item_purchase", shop.EXPECTED_ITEM_PURCHASE_SQL),
    ("segment_purchase", shop.EXPECTED_SEGMENT_PURCHASE_SQL),
])
def test_marts_are_whole_but_not_loaded_after_a_failed_check(spark, odd, caplog, monkeypatch, tmp_path, name, sql):
    monkeypatch.setattr(shop, "scratch_path", lambda spark, name: str(tmp_path / name))
    assert_same_rows(getattr(shop, name)(spark, odd), odd, sql)
    assert "client.client_name_not_null" in caplog.text
    assert not (tmp_path / name / "mart").exists()
