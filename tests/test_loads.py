"""Load rules on small exports built by the test (all rows are made up for the test)."""

from shoplake.plans import ingest, refresh
from shoplake.schemas import BOOKING_FEED, PRODUCT_FEED, SHOPPER_FEED
from shoplake.sources.warehouse import Warehouse

PRODUCTS = [
    (1, "Men", "Apparel", "Topwear", "Shirts", "Blue", "Summer", "2015.0", "Casual", "Acme Men Blue Shirt"),
    (2, "Women", "Apparel", "Topwear", "Tops", "Red", "Summer", "NA", "NA", "Acme Women Red Top"),
    (3, "Girls", "Footwear", "Shoes", "Flats", "Pink", "Fall", "2012", "Casual", " Tiny Co GIRL'S Flats\t"),
]
SHOPPERS = [
    (1, "Ana", "Lee", "ana1", "ana@mail.test", "F", "1990-02-03", "iOS", "d1", "17", -6.2, 106.8, "Kota", "Nusa", "2023-01-05"),
    (2, "Bo", "Kim", "bo2", "bo@mail.test", "M", "1985-12-30", "Android", "d2", "13", -7.1, 110.4, "Desa", "Nusa", "2023-02-01"),
]
CART = "[{'product_id': 1, 'quantity': 2, 'item_price': 100}, {'product_id': 3, 'quantity': 1.0, 'item_price': 50}]"


def _booking(bid, created, cart=CART, customer=1):
    return (created, customer, bid, "5e55a0a0-0000-4000-8000-000000000001", cart, "E-Wallet", "Success", 0, None,
            10, "2024-01-10T00:00:00Z", -6.2, 106.8, 260)


def _write_exports(spark, folder, products=PRODUCTS, shoppers=SHOPPERS, bookings=None):
    bookings = bookings or [_booking("0b000000-0000-4000-8000-000000000001", "2024-01-01T10:00:00Z"),
                            _booking("0b000000-0000-4000-8000-000000000002", "2024-01-02T10:00:00+07:00", "[]", 2)]
    spark.createDataFrame(products, PRODUCT_FEED).write.parquet(f"{folder}/product_feed.parquet")
    spark.createDataFrame(shoppers, SHOPPER_FEED).write.parquet(f"{folder}/shopper_feed.parquet")
    spark.createDataFrame(bookings, BOOKING_FEED).write.parquet(f"{folder}/booking_feed.parquet")


def test_clean_exports_load_and_dirty_keys_write_nothing(spark, scratch_dir):
    _write_exports(spark, f"{scratch_dir}/clean")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    result = ingest.load_products(spark, f"{scratch_dir}/clean", wh)
    assert result.written
    stored = {r.id: r for r in wh.read("bronze", "product").collect()}
    assert stored[1].brand == "Acme" and stored[2].brand == "Acme" and stored[3].brand == "Tiny Co"
    assert stored[2].year == 0 and stored[2].usage is None and stored[1].year == 2015
    dirty = PRODUCTS + [PRODUCTS[0]]
    _write_exports(spark, f"{scratch_dir}/dirty", products=dirty)
    before = wh.location("bronze", "product")
    again = ingest.load_products(spark, f"{scratch_dir}/dirty", wh)
    assert not again.written and again.rows.count() == 4
    assert wh.location("bronze", "product") == before


def test_full_refresh_replaces_only_its_table(spark, scratch_dir):
    _write_exports(spark, f"{scratch_dir}/day1")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    fact = refresh.refresh(spark, f"{scratch_dir}/day1", warehouse=wh)
    assert fact.count() == 3
    customers_before = wh.location("bronze", "customer")
    refresh.refresh(spark, f"{scratch_dir}/day1", {"customer": "incremental"}, warehouse=wh)
    assert wh.read("bronze", "customer").count() == 2
    assert wh.location("bronze", "customer") == customers_before
    assert wh.read("bronze", "transaction").count() == 3


def test_incremental_refresh_appends_new_keys_once(spark, scratch_dir):
    _write_exports(spark, f"{scratch_dir}/day1")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    refresh.refresh(spark, f"{scratch_dir}/day1", warehouse=wh)
    day2 = [_booking("0b000000-0000-4000-8000-000000000001", "2024-01-01T10:00:00Z"),
            _booking("0b000000-0000-4000-8000-000000000003", "2024-01-03T10:00:00Z")]
    _write_exports(spark, f"{scratch_dir}/day2",
                   shoppers=SHOPPERS + [(3, "Cy", "Ng", "cy3", None, "F", None, "iOS", "d3", "16", None, None,
                                         "Kota", "Nusa", "2023-03-01")],
                   bookings=day2)
    modes = {"product": "incremental", "customer": "incremental", "transaction": "incremental"}
    refresh.refresh(spark, f"{scratch_dir}/day2", modes, warehouse=wh)
    refresh.refresh(spark, f"{scratch_dir}/day2", modes, warehouse=wh)
    assert wh.read("bronze", "customer").count() == 3
    ids = sorted(r.booking_id[-1] for r in wh.read("bronze", "transaction").collect())
    assert ids == ["1", "1", "2", "3", "3"]
    assert wh.read("silver", "fact_transaction").count() == 5


def test_refresh_keeps_one_row_of_every_key(spark, scratch_dir):
    # made up for the test: a repeated product with another season, and one without an id
    odd = [(*PRODUCTS[0][:6], "Winter", *PRODUCTS[0][7:]), (None, *PRODUCTS[0][1:])]
    _write_exports(spark, f"{scratch_dir}/odd", products=PRODUCTS + odd, shoppers=SHOPPERS + [SHOPPERS[0]])
    keys = {p[0] for p in PRODUCTS if p[0] is not None}
    for mode in ("full", "incremental"):
        wh = Warehouse(spark, f"{scratch_dir}/{mode}")
        modes = dict.fromkeys(("product", "customer", "transaction"), mode)
        refresh.refresh(spark, f"{scratch_dir}/odd", modes, warehouse=wh)
        stored = [r.id for r in wh.read("bronze", "product").collect()]
        assert sorted(stored) == sorted(keys)
        assert wh.read("silver", "dim_product").count() == len(keys)
        assert wh.read("silver", "dim_customer").count() == len(SHOPPERS)
        again = refresh.refresh(spark, f"{scratch_dir}/odd", dict.fromkeys(modes, "incremental"), warehouse=wh)
        assert wh.read("bronze", "product").count() == len(keys) and again.count() == 3
    wh = Warehouse(spark, f"{scratch_dir}/reasons")
    refresh.refresh(spark, f"{scratch_dir}/odd", warehouse=wh)
    assert sorted(r.reason for r in wh.read("bronze", "_product_surplus").collect()) == ["null key", "repeated key"]


def test_violations_of_bookings_are_stored_and_lines_load(spark, scratch_dir):
    bookings = [_booking("0b000000-0000-4000-8000-000000000001", "soon"), (*_booking("0b000000-0000-4000-8000-000000000002", None)[:-1], 2**40)]
    _write_exports(spark, f"{scratch_dir}/raw", bookings=bookings)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    assert ingest.load_transactions(spark, f"{scratch_dir}/raw", wh).written
    found = {(r.row_key[-1], r.column_name, r.raw_value) for r in wh.read("bronze", "_transaction_violations").collect()}
    assert found == {("1", "created_at", "soon"), ("2", "total_amount", str(2**40))}
    assert wh.read("bronze", "transaction").count() == 4
