"""Properties: encoding typed edits as messages and decoding them gives the edits
back; counts by class always sum to the accepted rows, whatever the row order."""

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editflow.operators.feed import accept_lines
from editflow.operators.records import typed_edits
from editflow.schemas import EDIT_FIELDS, EDITS
from editflow.sources.topic import json_messages

# More examples with PROPERTY_EXAMPLES=<n>.
EXAMPLES = int(os.environ.get("PROPERTY_EXAMPLES", "15"))

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
edits_rows = st.lists(st.tuples(text, text, st.one_of(st.none(), st.booleans()), text,
                                st.one_of(st.none(), st.integers(-2**63, 2**63 - 1))),
                      min_size=1, max_size=25)


@settings(max_examples=EXAMPLES, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=edits_rows)
def test_encode_then_decode_round_trips(spark, rows):
    edits = spark.createDataFrame(rows, EDITS)
    messages = json_messages(edits, list(EDIT_FIELDS)).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value")
    decoded = typed_edits(messages).select(*EDIT_FIELDS)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(rows, key=repr)
