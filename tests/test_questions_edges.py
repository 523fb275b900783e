"""Edge cases of the staff, loyalty, station and string questions."""

from __future__ import annotations

from decimal import Decimal

from medlake.plans import staff, stations
from tests.helpers import d, write_tables

STAFF = "emp_id bigint, name string, department string, position string, salary decimal(10,2), months int, manager_id bigint"


def _staff(spark, tmp_path, salaries):
    rows = [(i, f"e{i}", "D", "p", Decimal(s), 1, None) for i, s in enumerate(salaries)]
    return write_tables(spark, tmp_path, staff=(rows, STAFF))


def test_rank_three_as_written_and_as_asked(spark, tmp_path):
    data = _staff(spark, tmp_path, [10, 20, 20, 30, 40])
    assert staff.rank_equals_third(spark, data).count() == 0  # ranks 1, 2, 2, 4, 5
    third = staff.nth_highest_salary_per_department(spark, data).collect()
    assert sorted(r.emp_id for r in third) == [1, 2]
    assert sorted(r.emp_id for r in staff.nth_highest_salary(spark, data).collect()) == [1, 2]


def test_nth_highest_needs_n_distinct_salaries(spark, tmp_path):
    data = _staff(spark, tmp_path, [10, 10, 20])
    assert staff.nth_highest_salary(spark, data).count() == 0


MEMBERS = "customer_id string, join_date date"
PURCHASES = "customer_id string, order_date date, product_id bigint"
MENU = "product_id bigint, product_name string, price decimal(10,2)"


def _loyalty(spark, tmp_path):
    menu = [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")), (3, "ramen", None)]
    members = [("C1", d("2021-01-10")), ("C1", d("2021-01-20"))]  # joined twice: earliest counts
    purchases = [("C1", d("2021-01-09"), 2), ("C1", d("2021-01-10"), 2), ("C1", d("2021-01-16"), 1),
                 ("C1", d("2021-01-17"), 2), ("C1", d("2021-01-09"), 9), ("C2", d("2021-01-05"), 1),
                 ("C1", d("2021-01-10"), 3)]
    return write_tables(spark, tmp_path, menu=(menu, MENU), members=(members, MEMBERS),
                        purchases=(purchases, PURCHASES))


STATION = "id bigint, city string, state string, countrycode string, population bigint, lat_n double, long_w double"


def test_vowel_edges_ignore_case_but_not_padding_or_accents(spark, tmp_path):
    names = ["Ada", "ada ", "Émile", "Oslo", "", None, "u", "bob"]
    rows = [(i, n, "S", "USA", 1, 0.0, 0.0) for i, n in enumerate(names)]
    data = write_tables(spark, tmp_path, station=(rows, STATION))
    start = {r.city for r in stations.cities_starting_with_vowel(spark, data).collect()}
    end = {r.city for r in stations.cities_ending_with_vowel(spark, data).collect()}
    both = {r.city for r in stations.cities_vowel_at_both_ends(spark, data).collect()}
    assert start == {"Ada", "ada ", "Oslo", "u"}
    assert end == {"Ada", "Oslo", "u", "Émile"}
    assert both == {"Ada", "Oslo", "u"}
    rules = {(r.rule, r.city) for r in stations.cities_not_vowel_edges(spark, data).collect()}
    assert ("first", "") in rules and ("either", "ada ") in rules and ("first", "Émile") in rules
    assert not any(c is None for _, c in rules)


def test_shortest_and_longest_break_ties_by_name(spark, tmp_path):
    rows = [(i, n, "S", "USA", 1, 0.0, 0.0) for i, n in enumerate(["bb", "aa", "cccc", "dddd", None])]
    data = write_tables(spark, tmp_path, station=(rows, STATION))
    got = {r.kind: (r.city, r.city_length) for r in stations.shortest_and_longest_city(spark, data).collect()}
    assert got == {"shortest": ("aa", 2), "longest": ("cccc", 4)}
