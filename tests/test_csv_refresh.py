"""The refresh from CSV exports, on files that the test writes (all rows are made up for the test)."""

import collections
from pathlib import Path

import pytest

from shoplake.plans import csv_refresh
from shoplake.sources.warehouse import Warehouse

CART = """"[{'product_id': 1, 'quantity': 2, 'item_price': 100}, {'product_id': 9, 'quantity': None, 'item_price': 50}]\""""
EXPORTS = {
    "product_feed": ["id,gender,masterCategory,subCategory,articleType,baseColour,season,year,usage,productDisplayName",
                     '1,Men,Apparel,Top,Shirts,Blue,Summer,2015.0,Casual,"Acme ""X"" Men Shirt"',
                     "1,Boys,Apparel,Top,Shirts,Blue,Summer,2012,Casual,Bold Boys Shirt",
                     "1,,Apparel,Top,Shirts,Blue,Summer,2012,Casual,Cold Boys Shirt",
                     ",Men,Apparel,Top,Shirts,Blue,Summer,2012,NA,Void Men Shirt",
                     "99999999999,Men,Apparel,Top,Shirts,Blue,Summer,2012,NA,Far Men Shirt",
                     "2,Men,Footwear,Shoes,Flats,NA,Fall,NA,NA,Tiny Women Flats",
                     "3,Men,Footwear,Shoes,Flats,NA,Fall,NA,NA,Odd Flats,surplus"],
    "shopper_feed": ["customer_id,first_name,last_name,username,email,gender,birthdate,device_type,device_id,device_version,"
                     "home_location_lat,home_location_long,home_location,home_country,first_join_date",
                     '1,Ana,Lee,ana,a@mail.test,MM,1990/02/03,iOS,d,17,-6.25,106.8,Kota,"Nu\nsa",2023-01-05',
                     "2,Bo,Kim,bo,b@mail.test,M,1985-12-30,iOS,d,17,north,,Desa,Raya,2023-02-01"],
    "booking_feed": ["created_at,customer_id,booking_id,session_id,product_metadata,payment_method,payment_status,promo_amount,promo_code,"
                     "shipment_fee,shipment_date_limit,shipment_location_lat,shipment_location_long,total_amount",
                     f"2024-01-01T20:00:00Z,1,b1,s1,{CART},E-Wallet,Success,0,NA,10,2024-01-10T00:00:00Z,1.5,2.5,260",
                     f"2024-01-01T20:00:00Z,1,b1,s1,{CART},E-Wallet,Success,0,NA,10,2024-01-10T00:00:00Z,1.5,2.5,260",
                     'soon,7,b2,s2,"[]",E-Wallet,Failed,0,SALE,10,2024-01-10T00:00:00Z,1.5,2.5,5000000000'],
}


@pytest.fixture(scope="module")
def loaded(spark):
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/csv-test".removeprefix("file:")
    for name, lines in EXPORTS.items():
        Path(f"{root}/exports/{name}.csv").mkdir(parents=True)
        Path(f"{root}/exports/{name}.csv/part.csv").write_text("\n".join(lines) + "\n")
    wh = Warehouse(spark, f"{root}/tables")
    return wh, f"{root}/exports", csv_refresh.refresh_from_csv(spark, f"{root}/exports", wh).collect()


def test_sales_keep_every_cart_line(loaded):
    rows = collections.Counter((r.booking_id, str(r.created_at), r.product_id, r.quantity, r.brand, r.home_country, r.promo_code, r.total_amount)
                               for r in loaded[2])
    assert rows == {("b1", "2024-01-02 03:00:00", 1, 2, "Bold", "Nu\nsa", None, 260): 2,
                    ("b1", "2024-01-02 03:00:00", 9, None, None, "Nu\nsa", None, 260): 2,
                    ("b2", "None", None, None, None, None, "SALE", None): 1}


def test_rejects_carry_their_reason(loaded):
    rows = loaded[0].read("bronze", "rejected").collect()
    unfit = {(r.table_name, r.row_key, r.column_name, r.value) for r in rows if r.column_name}
    assert unfit == {("product", "99999999999", "id", "99999999999"), ("customer", "1", "gender", "MM"), ("customer", "1", "birthdate", "1990/02/03"),
                     ("customer", "2", "home_location_lat", "north"), ("transaction", "b2", "created_at", "soon"),
                     ("transaction", "b2", "total_amount", "5000000000")}
    whole = collections.Counter((r.table_name, r.row_key, r.reason) for r in rows if not r.column_name)
    assert whole == {("product", "3", "line does not fit the header"): 1, ("product", "1", "repeated key"): 2, ("product", None, "null key"): 2}
    assert any("surplus" in r.value for r in rows)


def test_unknown_parents_are_listed(loaded):
    rows = collections.Counter(map(tuple, loaded[0].read("bronze", "unknown_parents").collect()))
    assert rows == {("b2", "customer", 7): 1, ("b1", "product", 9): 2}


def test_silver_is_rebuilt_and_a_rerun_changes_nothing(spark, loaded):
    wh, exports, first = loaded
    fact = wh.read("silver", "fact_transaction").count()
    assert fact == len(first) and wh.read("silver", "dim_product").count() == 2
    again = csv_refresh.refresh_from_csv(spark, exports, wh).collect()
    assert collections.Counter(again) == collections.Counter(first)
    assert wh.read("silver", "fact_transaction").count() == fact
