"""City names from labelled spellings, made up for the test."""

from __future__ import annotations

from tidemart.operators.cities import unify_city_names

# State, spelling, rows, and the name it should get.
LABELLED = [
    ("SP", "são paulo", 60, "são paulo"), ("SP", "sao paulo", 30, "são paulo"), ("SP", "são paulo", 1, "são paulo"),
    ("SP", "são pulo", 2, "são paulo"), ("SP", "saoo paulo", 1, "são paulo"), ("SP", "sao paxlo", 1, "são paulo"),
    ("SP", "sao paluo", 1, "são paulo"),
    # Two slips are too many, and other states have cities of their own.
    ("SP", "sa pulo", 1, "sa pulo"), ("RJ", "sao pauloo", 1, "sao pauloo"),
    # Both are frequent: two cities, each with its own errors.
    ("MG", "alta serra", 40, "alta serra"), ("MG", "alto serra", 25, "alto serra"), ("MG", "alt serra", 1, "alta serra"),
    ("MG", "alto sera", 1, "alto serra"),
    # Too short to tell.
    ("BA", "una", 20, "una"), ("BA", "uva", 1, "uva"), ("BA", "", 1, ""), ("BA", "x" * 5000, 2, "x" * 5000),
]


def test_labelled_spellings(spark, tmp_path):
    places = [(city, state) for state, city, rows, _ in LABELLED for _ in range(rows)] + [(None, "SP"), ("natal", None)]
    customers = spark.createDataFrame(places, "customer_city string, customer_state string")
    sellers = spark.createDataFrame([(9, "SP", "sao paulo")], "seller_id int, seller_state string, seller_city string")
    got = unify_city_names(customers, sellers, f"{tmp_path}/cities").collect()
    assert {(r.state, r.spelling): r.city_name for r in got} == {(s, c): name for s, c, _, name in LABELLED}
    assert sum(r.rows for r in got) == len(places) - 1
    assert spark.read.parquet(f"{tmp_path}/cities/customers").where("city_name is null").count() == 2
    assert spark.read.parquet(f"{tmp_path}/cities/sellers").collect() == [(9, "SP", "sao paulo", "são paulo")]


def test_no_places(spark, tmp_path):
    customers = spark.createDataFrame([], "customer_city string, customer_state string")
    sellers = spark.createDataFrame([], "seller_city string, seller_state string")
    assert unify_city_names(customers, sellers, f"{tmp_path}/none").count() == 0
