"""A suspect predicate that is switched off keeps every valid row, in the tap and in its trace."""

import pytest

from tapline.plans import commute, customers, deliveries, flights, words
from tapline.sources.tables import read_table
from tapline.plans.synthetic_inputs import synth_loans


@pytest.mark.parametrize("tap,trace,argument,table,valid", [
    (customers.repeat_customers_tap, customers.repeat_customers_trace, "customer", "purchases", "true"),
    (deliveries.delivery_faults_tap, deliveries.delivery_faults_trace, "min_rating", "deliveries", "rating is not null"),
    (flights.flight_distance_tap, flights.flight_distance_trace, "code", "airports", "true"),
    (commute.commute_by_city_tap, commute.commute_by_city_trace, "city", "zip_places", "size(split(line, ',')) >= 18"),
])
def test_all_valid_rows(spark, small_dir, tap, trace, argument, table, valid):
    n = read_table(spark, small_dir, table).where(valid).count()
    assert tap(spark, small_dir, **{argument: None}).count() == trace(spark, small_dir, **{argument: None}).count() == n > 0


def test_every_word(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    assert words.word_count_tap_rows(docs, None).count() == words.occurrences(docs).count()
    assert words.word_count_trace_rows(docs, None).count() == words.rare_words_trace_rows(docs).count()


def test_loans_have_whole_principals(spark, small_dir):
    lines = [r[-1] for r in synth_loans(spark, small_dir).limit(50).collect()]
    assert all(1000 <= int(line.split(",")[0]) <= 9999 for line in lines)
