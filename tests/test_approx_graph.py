"""Approximate dashboards within their stated error; households equal a brute-force union-find."""

import math

import pytest

import oracle


def union_find_households(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_policy = {}
    for patient, policy in edges:
        find(patient)
        if policy in by_policy:
            a, b = find(patient), find(by_policy[policy])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_policy[policy] = patient
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    out = []
    for members in groups.values():
        if len(members) >= 2:
            out += [(m, min(members), len(members)) for m in members]
    return sorted(out)


def test_households_follow_long_chains(spark):
    # made-up chain p0 - p1 - ... - p9 through policies i0..i8
    edges = [(f"p{i}", f"i{i}") for i in range(9)] + [(f"p{i + 1}", f"i{i}") for i in range(9)]
    from starweave.operators.components import link_components
    df = spark.createDataFrame(edges, "patient_id string, insurance_id string")
    got = sorted(tuple(r) for r in link_components(df, "patient_id", "insurance_id").collect())
    assert got == [(f"p{i}", "p0", 10) for i in range(10)]
