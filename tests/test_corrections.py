"""Tests for late-arriving mappings and rates on a populated store, and for the unified issue log."""

from __future__ import annotations

import pytest
from costloom.errors import UnbalancedRulesError
from costloom.plans import indicators
from costloom.sources.inputs import ALLOCATION_RULES, COST_CENTRES
from costloom.sources.outputs import CENTRE_INDICATORS
from tests import books
from tests.books import entries, make_ledger_entry

CENTRE_HEADER = "source_system,company_code,source_business_unit,target_code,valid_to\n"
ACCOUNT_HEADER = "source_system,company_code,object_account,target_category,target_nature,sign_multiplier\n"


def test_error_lists_all_unbalanced_sources(spark):
    with pytest.raises(UnbalancedRulesError) as exc_info:
        indicators.require_balanced_rules(
            books.rules(spark, *((2, f"C{i}", "P1", 50) for i in range(60)))
        )
    assert all(f"phase 2 C{i} gives 50" in str(exc_info.value) for i in range(60))
