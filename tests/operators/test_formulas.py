"""Test that stored formulas match Python's results regardless of the other rows in the table."""

import math
import random
import re

import pytest

from lotloom.operators import formulas
from tests.building import table
from tests.plain_formulas import reference_evaluate_formula

OPERAND_PAIRS = [
    (1200, 40),
    (-7.5, 2),
    (2.5, -0.1),
    (1, 0.1),
    (0, 0),
    (None, 3),
    (math.nan, 1),
    (3, math.inf),
]
FORMULA_TEMPLATES = [
    "({}+{})",
    "{}-{}",
    "{}*{}",
    "{}/{}",
    "-{}**{}",
    "abs({})",
    "round({})",
    "min({},{})",
    "max({},3,{})",
]

# Synthetic inputs that must be rejected and never executed.
INVALID_FORMULAS = [
    *[
        "",
        " ",
        None,
        "x/",
        "2^x",
        "X",
        "z",
        "x.real",
        "x if y else 1",
        "x < y",
        "[x]",
        "(x, y)",
        "True",
        "1j",
        "0x10",
    ],
    *[
        "open('f')",
        "__import__('os')",
        "abs(x, y)",
        "round(x, 1)",
        "min(x)",
        "max()",
        "min(*x, y)",
        "abs",
        "x(1)",
    ],
    *["2 # note", "ｘ", "007", "~1", "not x", "...", "(" * 500 + "1" + ")" * 500],
]


@pytest.fixture
def evaluate(spark, capsys):
    def evaluate_cases(cases):
        df = table(
            spark,
            "n int, text string, a double, b double",
            [(n, *case) for n, case in enumerate(cases)],
        )
        result = formulas.evaluate_formulas(
            df, "text", {"x": "a", "y": "b"}, into="value"
        )
        result.explain()
        assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
        return [value for _, value in sorted(result.select("n", "value").collect())]

    return evaluate_cases


def random_formula(rng, depth):
    if depth == 0:
        return rng.choice(["x", "y", "2", "0.5", "0", "1e308"])
    operands = random_formula(rng, depth - 1), random_formula(rng, rng.randrange(depth))
    return rng.choice(FORMULA_TEMPLATES).format(*operands)


def test_results_match_python_reference(evaluate):
    rng = random.Random(7)
    texts = [
        "x//y",
        "x%y",
        "-x%y*2",
        "(x//y+1)*2",
        " -x**2 ",
        "1+1/(x/0)",
        "1/1e999",
        "x**0",
        "2**-1",
        "+y",
        "1_0.e-1",
    ]
    texts += [random_formula(rng, 3) for _ in range(60)]
    cases = [(text, a, b) for text in texts for a, b in OPERAND_PAIRS]
    assert evaluate(cases) == pytest.approx(
        [reference_evaluate_formula(text, {"x": a, "y": b}) for text, a, b in cases],
        rel=1e-12,
    )


def test_invalid_formulas_evaluate_to_null(evaluate):
    assert evaluate([(text, 1.0, 2.0) for text in INVALID_FORMULAS]) == [None] * len(
        INVALID_FORMULAS
    )


def test_supports_long_formulas_and_many_distinct_formulas(spark):
    def evaluate_texts(texts):
        df = table(spark, "text string, a double", [(text, 10.0) for text in texts])
        return dict(
            formulas.evaluate_formulas(df, "text", {"x": "a"}, into="value")
            .drop("a")
            .collect()
        )

    long_formulas = {
        "+".join(["x"] * 100_000): 1_000_000,
        "x" + "%7" * 40: 3,
        "-" * 20_001 + "x": -10,
    }
    many_formulas = {f"x*{factor}": 10 * factor for factor in range(5_000)}
    assert evaluate_texts(long_formulas) == long_formulas
    assert evaluate_texts(many_formulas) == many_formulas


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_fuzzed_formulas_are_accepted_iff_valid_python_arithmetic(evaluate):
    rng = random.Random(8)
    tokens = [
        *"xxyy+-*/%(()),. 02",
        "**",
        "//",
        "1_0",
        "e3",
        "abs(",
        "min(",
        "max (",
        ",y)",
        "\n",
    ]
    texts = list(
        {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(80_000)}
    )
    expected = [
        reference_evaluate_formula(text, {"x": 3.0, "y": -2.0}) for text in texts
    ]
    assert sum(value is not None for value in expected) > 500
    assert evaluate([(text, 3.0, -2.0) for text in texts]) == [
        value and pytest.approx(value) for value in expected
    ]


def test_results_are_identical_regardless_of_other_rows(evaluate):
    rng = random.Random(9)
    cases = [
        ("x**y%7", rng.uniform(1, 5_000), rng.uniform(1, 30)) for _ in range(2_000)
    ]
    other_cases = [
        (text, 1.0, 1.0)
        for text in [
            "x//2//3//4",
            "+".join(["x"] * 10_000),
            *(f"x*{n}" for n in range(200)),
        ]
    ]
    assert evaluate(cases + other_cases)[: len(cases)] == evaluate(cases)
