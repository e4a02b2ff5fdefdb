"""Hand-built transaction rows for unit tests.

Names, cards and merchants here are made up for the tests.
"""

import itertools

TXN_SCHEMA = (
    "txn_id bigint, trans_num string, trans_date_trans_time string, cc_num bigint, merchant string, "
    "category string, amt double, first string, last string, gender string, city string, state string, "
    "city_pop bigint, dob string, is_fraud int, export_file string, ingested_at timestamp_ntz"
)
FIELDS = [f.strip().split(" ")[0] for f in TXN_SCHEMA.split(",")]

_ids = itertools.count(1)


def txn(time="2025-01-06 10:00:00", card=1, amt=10.0, category="travel", gender="F", state="CA",
        city_pop=1000, dob="1990-01-01", is_fraud=0, txn_id=None, **extra):
    import datetime

    row = {
        "txn_id": txn_id if txn_id is not None else next(_ids),
        "trans_num": "0" * 32,
        "trans_date_trans_time": time,
        "cc_num": card,
        "merchant": "Test Shop",
        "category": category,
        "amt": amt,
        "first": "Ann",
        "last": "Example",
        "gender": gender,
        "city": "Testville",
        "state": state,
        "city_pop": city_pop,
        "dob": dob,
        "is_fraud": is_fraud,
        "export_file": "test.csv",
        "ingested_at": datetime.datetime(2025, 7, 1),
    }
    row.update(extra)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], TXN_SCHEMA)
