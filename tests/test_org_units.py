"""Tests for org unit level labels, reporting views and tree traversal."""

from __future__ import annotations

from random import Random

from tallyhouse.operators import levels, org_tree, org_views
from tests.plain_tables import make_org_unit
from tests.support import collect_multiset, make_df


def test_levels_are_sorted_in_descending_lexicographic_order(spark):
    rows = [
        {
            "countryuid": "a",
            "name3": "A",
            "country": 9,
            "prioritization": 9,
            "facility": 10,
        },
        {"countryuid": "b", "name3": "A", "name4": "B", "country": 3},
    ]
    levels_df = levels.get_country_levels(make_df(spark, "org_levels", rows), "A")
    assert sorted(
        collect_multiset(levels_df, "position", "label", "level").elements()
    ) == [
        (1, "country", "9"),
        (2, "psnu", "9"),
        (3, "facility", "10"),
        (4, "community", None),
    ]


def test_hierarchy_fills_levels_below_unit_with_placeholders(references):
    tables = references.tables
    hierarchy_df = org_views.build_org_hierarchy(
        tables["org_units"], tables["org_levels"]
    )
    placeholder = "Data reported above community level"
    assert set(
        collect_multiset(
            hierarchy_df,
            "orgunit_uid",
            "orgunit_type",
            "facilityuid",
            "community",
            "psnu",
        )
    ) == {
        ("clinic", "facility", "clinic", "Town", "Area"),
        ("ward", "facility", "ward", "Town", "Area"),
        ("town", "community", "~", "Town", "Area"),
        ("area", "psnu", "~", placeholder, "Area"),
    }


def test_ancestors_match_naive_traversal_at_any_depth(spark):
    rng = Random(3)
    parents = {f"deep{n}": f"deep{n - 1}" for n in range(150)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 11}" for n in range(11)}
    parents |= {
        f"any{n}": rng.choice([*parents, f"any{n}", "any0", None]) for n in range(60)
    }

    expected = {}
    for uid in parents:
        path, current_uid = [], uid
        while current_uid in parents and current_uid not in path:
            path.append(current_uid)
            current_uid = parents[current_uid]
        expected |= {
            (uid, ancestor, distance): 1 for distance, ancestor in enumerate(path)
        }

    units_df = make_df(
        spark,
        "org_units",
        [make_org_unit(uid, 1, parent_uid) for uid, parent_uid in parents.items()],
    )
    assert (
        collect_multiset(
            org_tree.get_ancestors(units_df), "orgunit_uid", "ancestor_uid", "distance"
        )
        == expected
    )


def test_tree_errors_are_detected_independently(spark):
    units = [
        make_org_unit("land", 3, "world"),
        make_org_unit("sound", 4, "land"),
        make_org_unit("skips", 6, "land", orgunit_parent="Old name"),
        make_org_unit("lost", None, "gone"),
        make_org_unit("loop", 4, "loop"),
        make_org_unit("under loop", 5, "loop"),
    ]
    errors_df = org_tree.find_tree_errors(make_df(spark, "org_units", units))
    assert set(collect_multiset(errors_df, "orgunit_uid", "fault")) == {
        ("skips", "level_gap"),
        ("skips", "stale_parent_name"),
        ("lost", "no_level"),
        ("lost", "orphan"),
        ("lost", "cut_off"),
        ("loop", "level_gap"),
        ("loop", "cycle"),
        ("loop", "cut_off"),
        ("under loop", "cut_off"),
    }
