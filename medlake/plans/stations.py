"""String and filter questions over stations and students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.tables import read_table

# The vowels of the name tests: plain a, e, i, o, u in both cases.
VOWELS = ["a", "e", "i", "o", "u", "A", "E", "I", "O", "U"]


def _first(col):
    return F.substring(col, 1, 1)


def _last(col):
    return F.substring(col, -1, 1)


def _cities(spark, data_dir):
    return read_table(spark, data_dir, "station")


def cities_with_even_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names of stations with an even id."""
    return _cities(spark, data_dir).where(F.pmod("id", F.lit(2)) == 0).select("city").distinct()


def _vowel_filter(spark, data_dir, cond):
    city = F.col("city")
    return _cities(spark, data_dir).where(city.isNotNull() & cond(city)).select("city").distinct()


def cities_starting_with_vowel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names whose first character is a vowel, case ignored."""
    return _vowel_filter(spark, data_dir, lambda c: _first(c).isin(VOWELS))


def cities_ending_with_vowel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names whose last character is a vowel, case ignored."""
    return _vowel_filter(spark, data_dir, lambda c: _last(c).isin(VOWELS))


def cities_vowel_at_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names starting and ending with a vowel."""
    return _vowel_filter(spark, data_dir, lambda c: _first(c).isin(VOWELS) & _last(c).isin(VOWELS))


def cities_not_vowel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names failing the vowel test at the start, the end, or either."""
    names = _cities(spark, data_dir).where(F.col("city").isNotNull()).select("city").distinct()
    no_first = ~_first(F.col("city")).isin(VOWELS)
    no_last = ~_last(F.col("city")).isin(VOWELS)
    rules = F.array(
        F.when(no_first, F.lit("first")),
        F.when(no_last, F.lit("last")),
        F.when(no_first | no_last, F.lit("either")),
    )
    return (names.select(F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "city"))


def city_filter_compare(spark: SparkSession, data_dir: str, country: str = "USA",
                        min_population: int = 100000) -> DataFrame:
    """Stations of one country whose population exceeds a bar."""
    return (_cities(spark, data_dir)
            .where((F.col("countrycode") == country) & (F.col("population") > min_population))
            .select("id", "city", "population"))


def students_by_name_suffix(spark: SparkSession, data_dir: str, bar: int = 75) -> DataFrame:
    """Students above the bar, by the last three characters of the name, then id."""
    return (read_table(spark, data_dir, "students")
            .where(F.col("marks") > bar)
            .orderBy(F.substring("name", -3, 3).asc_nulls_first(), F.col("id").asc())
            .select("id", "name"))


def shortest_and_longest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest and the longest city name; ties go to the smaller name."""
    named = (_cities(spark, data_dir).where(F.col("city").isNotNull())
             .select("city", F.length("city").alias("city_length")))
    shortest = named.orderBy(F.col("city_length").asc(), F.col("city").asc()).limit(1)
    longest = named.orderBy(F.col("city_length").desc(), F.col("city").asc()).limit(1)
    return (shortest.select(F.lit("shortest").alias("kind"), "city", "city_length")
            .unionByName(longest.select(F.lit("longest").alias("kind"), "city", "city_length")))


def city_duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null city entries minus distinct city names."""
    return _cities(spark, data_dir).agg(
        (F.count("city") - F.count_distinct("city")).cast("bigint").alias("difference"))


def distinct_city_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (city, state) pairs, nulls included."""
    return _cities(spark, data_dir).select("city", "state").distinct()


def duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names used by more than one station, with their counts."""
    return (_cities(spark, data_dir).where(F.col("city").isNotNull())
            .groupBy("city").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def character_signature(col):
    """The text with repeated characters dropped, first occurrences kept."""
    return F.array_join(F.array_distinct(F.split(col, "")), "")


def city_character_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city names grouped by their character signature."""
    names = _cities(spark, data_dir).where(F.col("city").isNotNull()).select("city").distinct()
    return (names.withColumn("signature", character_signature(F.col("city")))
            .groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n_cities"), F.array_sort(F.collect_list("city")).alias("cities")))


CITIES_WITH_EVEN_ID_SQL = "SELECT DISTINCT city FROM station WHERE id % 2 = 0"
CITIES_STARTING_WITH_VOWEL_SQL = """SELECT DISTINCT city FROM station
WHERE city IS NOT NULL AND left(city, 1) IN ('a','e','i','o','u','A','E','I','O','U')"""
CITIES_ENDING_WITH_VOWEL_SQL = """SELECT DISTINCT city FROM station
WHERE city IS NOT NULL AND right(city, 1) IN ('a','e','i','o','u','A','E','I','O','U')"""
CITIES_VOWEL_AT_BOTH_ENDS_SQL = """SELECT DISTINCT city FROM station
WHERE city IS NOT NULL AND left(city, 1) IN ('a','e','i','o','u','A','E','I','O','U')
  AND right(city, 1) IN ('a','e','i','o','u','A','E','I','O','U')"""
CITIES_NOT_VOWEL_EDGES_SQL = """WITH c AS (SELECT DISTINCT city,
  left(city, 1) NOT IN ('a','e','i','o','u','A','E','I','O','U') AS nf,
  right(city, 1) NOT IN ('a','e','i','o','u','A','E','I','O','U') AS nl
  FROM station WHERE city IS NOT NULL)
SELECT 'first' AS rule, city FROM c WHERE nf
UNION ALL SELECT 'last', city FROM c WHERE nl
UNION ALL SELECT 'either', city FROM c WHERE nf OR nl"""
CITY_FILTER_COMPARE_SQL = """SELECT id, city, population FROM station
WHERE countrycode = 'USA' AND population > 100000"""
STUDENTS_BY_NAME_SUFFIX_SQL = """SELECT id, name FROM students WHERE marks > 75
ORDER BY right(name, 3) NULLS FIRST, id"""
SHORTEST_AND_LONGEST_CITY_SQL = """(SELECT 'shortest' AS kind, city, CAST(length(city) AS INT) AS city_length
  FROM station WHERE city IS NOT NULL ORDER BY length(city), city LIMIT 1)
UNION ALL
(SELECT 'longest', city, CAST(length(city) AS INT) FROM station WHERE city IS NOT NULL
  ORDER BY length(city) DESC, city LIMIT 1)"""
CITY_DUPLICATE_SURPLUS_SQL = """SELECT CAST(count(city) - count(DISTINCT city) AS BIGINT) AS difference FROM station"""
DISTINCT_CITY_STATES_SQL = "SELECT DISTINCT city, state FROM station"
DUPLICATE_CITIES_SQL = """SELECT city, CAST(count(*) AS BIGINT) AS occurrences FROM station
WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1"""
