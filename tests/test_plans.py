"""Plan shape: native expressions only, explicit anti joins, pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from duesledger.operators import  charges, views


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_eligibility_uses_anti_join_and_pushdown(spark, sf0001):
    plan = _plan(charges.run_eligible_for_period(spark, sf0001))
    assert "LeftAnti" in plan and "LeftSemi" in plan
    fees = _plan(views.run_collector_worklist(spark, sf0001))
    assert "EqualTo(accounttype,fee)" in fees and "GreaterThan(amountoutstanding" in fees
