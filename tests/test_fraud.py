"""Fraud scores: held-out ranking and calibration, and tables without anything to learn from."""

from __future__ import annotations

import os
from itertools import groupby
from operator import itemgetter

from pyspark.sql import functions as F

from sparkprep.functions.values import decimal_value
from sparkprep.plans import cards, fraud
from sparkprep.sources.parquet import read_table


def ranking(scored) -> float:
    """The chance that a flagged row scores above another one."""
    above = below = 0.0
    flagged = sum(f for _, f in scored)
    for _, tied in groupby(sorted(scored), key=itemgetter(0)):
        marks = [f for _, f in tied]
        others = len(marks) - sum(marks)
        above += sum(marks) * (below + others / 2)
        below += others
    return above / (flagged * below)


def test_scores_rank_and_estimate_later_transactions(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = fraud.txn_fraud_scores(spark, folder).collect()
    first = cards.first_received(read_table(spark, folder, "card_txns")).where("received_at >= '2016-10-01'")
    value = dict(first.select("Transaction_ID", F.coalesce(decimal_value("Transaction_Value"), F.lit(-1.0))).collect())
    assert len(found) == len(value) and {r.Transaction_ID for r in found} == set(value)
    flags = {r[0] for r in read_table(spark, folder, "fraud_flags").select("Transaction_ID").collect()}
    assert all(r.flagged == (r.Transaction_ID in flags) and 0 <= r.fraud_score <= 1 for r in found)
    share = sum(r.flagged for r in found) / len(found)
    assert share / 2 <= sum(r.fraud_score for r in found) / len(found) <= 2 * share
    plain = ranking([(value[r.Transaction_ID], r.flagged) for r in found])
    assert ranking([(r.fraud_score, r.flagged) for r in found]) >= plain - 0.02


def test_nothing_to_learn_from(spark, sf0001):
    found = fraud.txn_fraud_scores(spark, sf0001, cutoff="2015-01-01T00:00:00Z").collect()
    assert found and {r.fraud_score for r in found} == {0.0}
