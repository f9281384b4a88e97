import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.helpers import MAX_ID, MIN_ID, HASH_PARAMS, frame, make_item_df, rows
from trisketch.functions.hashing import LARGE_PRIME, HashParams, HashRow, edge_bucket
from trisketch.functions.parsing import parse_edge_lines, parse_item_lines
from trisketch.functions.stats import floor_div, upper_median, decimal_square
from trisketch.sources.tables import SCHEMAS

IDS = [MIN_ID, -8192, -1, 0, 1, 262_208, 10**16, MAX_ID]


@pytest.mark.parametrize(
    "params", [HASH_PARAMS, HashParams.from_seed(1, prime=LARGE_PRIME)]
)
def test_linear_hash_matches_exact_arithmetic(spark, params):
    row, prime = params.rows[0], params.prime
    hashed = make_item_df(spark, IDS).select(
        "item", params.bucket("item", row, 7), params.sign("item", row)
    )
    assert rows(hashed) == [
        (
            x,
            (row.a * x + row.b) % prime % 7,
            1 if (row.sign_a * x + row.sign_b) % prime % 2 else -1,
        )
        for x in IDS
    ]


def test_edge_bucket_ignores_direction(spark):
    expected = int(hashlib.md5(f"42,{MIN_ID},7".encode()).hexdigest()[:8], 16) % 1000
    assert (
        rows(
            frame(spark, [(MIN_ID, 7), (7, MIN_ID)]).select(edge_bucket("u", "v", 1000))
        )
        == [(expected,)] * 2
    )


def test_seed_determines_hash_coefficients():
    assert HashParams.from_seed(3, seed=1) == HashParams.from_seed(5, seed=1).subset(
        0, 3
    )
    assert HashParams.from_seed(3, seed=1) != HashParams.from_seed(3, seed=2)


@pytest.mark.parametrize(
    "build",
    [
        lambda: HashParams(()),
        lambda: HashParams.from_seed(0),
        lambda: HashParams((HashRow(0, 0, 1, 1, 1),)),
        lambda: HashParams((HashRow(0, 1, 8191, 1, 1),)),
        lambda: HashParams(HASH_PARAMS.rows[:1] * 2),
        lambda: HashParams(HASH_PARAMS.rows, prime=2**61 - 1),
    ],
)
def test_invalid_hash_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_hash_params_from_table_requires_all_requested_rows(spark):
    params_df = frame(spark, HASH_PARAMS.rows[::-1], SCHEMAS["hash_params"])
    assert HashParams.from_table(params_df, 3) == HASH_PARAMS.subset(0, 3)
    with pytest.raises(ValueError, match="each idx"):
        HashParams.from_table(params_df, 6)


# The malformed lines in these two mappings are synthetic test data.
EDGE_LINES = {
    "1,2": (1, 2),
    "+1,-002": (1, -2),
    " 1\t, 2 ": (1, 2),
    '1,2,"open quote': (1, 2),
    "1,2,": (1, 2),
    f"{MIN_ID},{'0' * 5000}{MAX_ID}": (MIN_ID, MAX_ID),
    "": "blank",
    " \t": "blank",
    "1": "short",
    "1;2": "short",
    "\u00a0": "short",
    "u,v": "not_integer",
    "1,": "not_integer",
    "1,,2": "not_integer",
    "1.0,2": "not_integer",
    "1,2L": "not_integer",
    "1,+-2": "not_integer",
    "1,-": "not_integer",
    "1,2 3": "not_integer",
    "1,\x0b2": "not_integer",
    "1,2\u0085": "not_integer",
    "1,\u0662": "not_integer",
    "\u22121,2": "not_integer",
    f"{MAX_ID + 1},x": "not_integer",
    f"{MAX_ID + 1},1": "overflow",
    f"1,{MIN_ID - 1}": "overflow",
}
ITEM_LINES = {
    "5": 5,
    "\t+05 ": 5,
    str(MIN_ID): MIN_ID,
    **dict.fromkeys(["", "5,5", "5.", "1e3", "9" * 5000]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lines_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    edges = parse_edge_lines(
        frame(spark, [(line,) for line in EDGE_LINES], "line STRING")
    ).collect()
    assert {row.line: row.problem or (row.u, row.v) for row in edges} == EDGE_LINES
    items = parse_item_lines(
        frame(spark, [(line,) for line in ITEM_LINES], "line STRING")
    ).collect()
    assert dict(items) == ITEM_LINES


def test_upper_median_pads_with_zeros_and_returns_upper_middle_value(spark):
    cases = [([4, 1, 3, 2], 4), ([5, 7], 5), ([5, 7], 4), ([-5, -7], 3), ([9], 1)]
    medians = spark.range(1).select(
        *(upper_median(lit(values), count) for values, count in cases)
    )
    assert rows(medians) == [(3, 0, 5, -5, 9)]


def test_decimal_square_and_floor_div_are_exact_for_large_values(spark):
    values = [-(2**62), -7, 0, 7, MAX_ID]
    result = make_item_df(spark, values).select(
        "item", decimal_square("item"), floor_div("item", 5)
    )
    assert rows(result) == [(x, x * x, x // 5) for x in values]
