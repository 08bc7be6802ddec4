"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import duckdb

from tests.llm.texts import (
    table,
)
from tillstar.llm.randomness import compute_fdr_cutoffs

NON_SECRET_TOKENS = """
    AbstractSingletonProxyFactoryBean getElementsByTagNameAndNamespace internationalization
    spark_sql_shuffle_partitions_default /usr/local/share/applications/editor
    how-to-bake-sourdough-bread-at-home-2021 Donaudampfschifffahrtsgesellschaft
    MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS 123456789012345678901234567890 aaaaaaaaaaaaaaaaaaaaaaaaa
    abcdefghijklmnopqrstuvwxyz0123456789 aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3 ------------------------
    com/example/project/service/UserAccountService report_2023_final_version_12_draft
    THEQUICKBROWNFOXJUMPSOVERTHELAZYDOGAGAINANDAGAIN convertUtf8StringToBase64Encoded
""".split()


def find_known_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            8,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_fdr_cutoff_tightens_with_number_of_tokens_tested(spark):
    families = [[0.009], [0.009, 0.5], [0.009, 0.004], [0.0, 0.9, 0.0045, 0.7]]
    rows = [
        (family_id, p) for family_id, p_values in enumerate(families) for p in p_values
    ]
    cutoffs_df = compute_fdr_cutoffs(
        table(spark, rows, family="int32", p_value="float64"), 0.01
    )
    significant = {
        n: [p for p in families[n] if p <= cutoff] for n, cutoff in cutoffs_df.collect()
    }
    assert significant == {0: [0.009], 2: [0.009, 0.004], 3: [0.0, 0.0045]}
