"""Acceptance of numeric payload fields, checked against a plain statement of the rule."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators import ingest
from ledgerflow.session import use_job_settings
from tests.helpers import A, B, epoch, messages_df, message, tx

T0 = "2025-06-29T10:00:00Z"
INTEGER = re.compile(r"-?[0-9]+")

integers = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64),
    st.integers(min_value=10**36, max_value=10**40),
    st.sampled_from([0, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**38 - 1, 10**38]),
)
amount_text = st.one_of(
    integers.map(str),
    integers.map(lambda v: json.dumps(str(v))),
    st.sampled_from(["0.7", "1.0", "1e3", '"12a"', '""', "true", "null", '" 5"']),
)


def expected_reason(value_text: str, gas_text: str):
    def parsed(text):
        decoded = json.loads(text)
        if decoded is None:
            return None
        if isinstance(decoded, bool):
            return "true" if decoded else "false"
        if isinstance(decoded, float):
            return repr(decoded)
        return str(decoded)

    value, gas = parsed(value_text), parsed(gas_text)
    if value is not None and not (INTEGER.fullmatch(value) and len(value.lstrip("-")) <= 38):
        return ingest.REASON_NOT_INTEGER + "value"
    if gas is not None and not (INTEGER.fullmatch(gas) and -(2**63) <= int(gas) < 2**63):
        return ingest.REASON_NOT_INTEGER + "gas"
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amount_text, amount_text), min_size=1, max_size=12))
def test_numeric_fields(spark, cases):
    use_job_settings(spark)
    t = epoch(T0)
    rows = []
    for i, (value_text, gas_text) in enumerate(cases):
        base = tx(str(i), A, B, 0, t)
        body = json.dumps({k: v for k, v in base.items() if k not in ("value", "gas")})
        payload = body[:-1] + f', "value": {value_text}, "gas": {gas_text}}}'
        rows.append(message(str(i), T0, payload))
    judged = {r["item_id"]: r for r in ingest.parse_messages(messages_df(spark, rows)).collect()}
    for i, (value_text, gas_text) in enumerate(cases):
        row = judged[str(i)]
        assert row["reason"] == expected_reason(value_text, gas_text), (value_text, gas_text)
        if row["reason"] is None and json.loads(value_text) is not None:
            assert int(row["value"]) == int(json.loads(value_text))
