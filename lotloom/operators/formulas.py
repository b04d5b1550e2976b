"""Evaluate arithmetic formulas stored in a string column against each row's values.

A formula is a Python expression limited to decimal literals, declared variables, parentheses, unary signs,
``+ - * / // % **``, single-argument ``abs`` and ``round``, and multi-argument ``min`` and ``max``. The text is never
executed as code.

Executors compile each distinct formula to postfix instructions. These are joined back to the input and evaluated by a
single Spark SQL expression, which is the same regardless of the number or length of the formulas.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotloom.storage import materialize


class _Operator(NamedTuple):
    """An operator's arity, precedence (``binding``) and SQL template.

    In ``sql``, ``{b}`` is the last operand and ``{a}`` is the one before it.
    """

    arity: int
    binding: int
    sql: str


# Python's remainder takes the sign of the divisor, Spark's that of the dividend. Evaluates to 1 when they differ.
_SIGNS_DIFFER = "int(signum(try_mod({a}, {b})) * signum({b}) < 0)"

_OPERATORS = {
    "+": _Operator(2, 1, "{a} + {b}"),
    "-": _Operator(2, 1, "{a} - {b}"),
    "*": _Operator(2, 2, "{a} * {b}"),
    "/": _Operator(2, 2, "try_divide({a}, {b})"),
    "//": _Operator(
        2, 2, "rint(try_divide({a} - try_mod({a}, {b}), {b})) - " + _SIGNS_DIFFER
    ),
    "%": _Operator(2, 2, "try_mod({a}, {b}) + {b} * " + _SIGNS_DIFFER),
    "sign +": _Operator(1, 3, "{b}"),
    "sign -": _Operator(1, 3, "-{b}"),
    "**": _Operator(2, 4, "power({a}, {b})"),
    "abs()": _Operator(1, 0, "abs({b})"),
    "round()": _Operator(1, 0, "rint({b})"),
    "min()": _Operator(
        2, 0, "CASE WHEN {b} < {a} THEN {b} WHEN {b} >= {a} THEN {a} END"
    ),
    "max()": _Operator(
        2, 0, "CASE WHEN {b} > {a} THEN {b} WHEN {b} <= {a} THEN {a} END"
    ),
}

_DIGITS = "[0-9](?:_?[0-9])*+"
_EXPONENT = f"(?:[eE][-+]?{_DIGITS})"
_NUMBER = re.compile(
    rf"(?:{_DIGITS}\.(?:{_DIGITS})?|\.{_DIGITS}){_EXPONENT}?|{_DIGITS}{_EXPONENT}|0(?:_?0)*|{_DIGITS}"
)
_TOKEN = re.compile(
    rf"(?:abs|round|min|max)[ \t\f]*\(|,[ \t\f\r\n]*\)|\*\*|//|{_NUMBER.pattern}|\w+|[^ \t\f]"
)

# Matches Python's own limit on nested parentheses.
_MAX_NESTING = 200

_INSTRUCTIONS_SCHEMA = "array<struct<symbol: string, arity: int, number: double>>"


def evaluate_formulas(
    df: DataFrame, formula_column: str, variables: Mapping[str, str], into: str
) -> DataFrame:
    """Evaluate each row's formula into the column ``into``. ``variables`` maps variable names to numeric columns.

    The result is null if the formula is invalid. It is 0 if any referenced variable or intermediate result is null,
    undefined or infinite.
    """

    def compile_formulas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        instruction_type = pa.struct(
            {"symbol": pa.string(), "arity": pa.int32(), "number": pa.float64()}
        )
        for batch in batches:
            postfix_exprs = (
                _parse_to_postfix(formula, variables)
                for formula in batch[formula_column].to_pylist()
            )
            instructions = [
                symbols and list(map(_to_instruction, symbols))
                for symbols in postfix_exprs
            ]
            yield batch.append_column(
                "_steps", pa.array(instructions, pa.list_(instruction_type))
            )

    formulas_df = df.select(formula_column).dropna().distinct()
    compiled_df = materialize(
        formulas_df.mapInArrow(
            compile_formulas,
            f"`{formula_column}` string, _steps {_INSTRUCTIONS_SCHEMA}",
        )
    )
    result_df = df.join(compiled_df, formula_column, "left").withColumn(
        into, expr(_build_evaluator_sql(variables))
    )
    return result_df.select(*dict.fromkeys([*df.columns, into]))


def _build_evaluator_sql(variables: Mapping[str, str]) -> str:
    """Build a SQL stack machine: each instruction pops its operands and pushes the result, or null if non-finite."""
    sql_by_symbol = {
        symbol: op.sql.format(a="_stack[1]", b="_stack[0]")
        for symbol, op in _OPERATORS.items()
    }
    sql_by_symbol |= {name: f"double(`{column}`)" for name, column in variables.items()}
    cases = " ".join(
        f"WHEN '{symbol}' THEN {sql}" for symbol, sql in sql_by_symbol.items()
    )
    result = f"coalesce(_step.number, CASE _step.symbol {cases} END)"
    stack_top = f"transform(array({result}), _value -> if(abs(_value) < double('inf'), _value, NULL))"
    stack = f"concat({stack_top}, slice(_stack, _step.arity + 1, size(_stack)))"
    return f"aggregate(_steps, array()::array<double>, (_stack, _step) -> {stack}, _stack -> coalesce(_stack[0], 0D))"


def _to_instruction(symbol: str) -> tuple[str, int, float | None]:
    arity = _OPERATORS[symbol].arity if symbol in _OPERATORS else 0
    return symbol, arity, float(symbol) if _NUMBER.fullmatch(symbol) else None


def _parse_to_postfix(formula: str, variables: Collection[str]) -> list[str] | None:
    """Convert a formula to postfix tokens with the shunting-yard algorithm, or return None if it is invalid.

    The ``ast`` module is avoided because it would hit the recursion limit on a long sum.
    """
    output = []
    op_stack = []
    paren_stack = []
    expects_operand = True
    for token in _TOKEN.findall(formula.strip()):
        if paren_stack and token in ("\r", "\n"):
            continue
        if expects_operand and token in ("+", "-"):
            op_stack.append(f"sign {token}")
        elif (
            expects_operand and token.endswith("(") and len(paren_stack) < _MAX_NESTING
        ):
            paren_stack.append((f"{token[:-1].rstrip()}()", 1, op_stack))
            op_stack = []
        elif expects_operand and (token in variables or _NUMBER.fullmatch(token)):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _OPERATORS:
            while (
                op_stack
                and token != "**"
                and _OPERATORS[op_stack[-1]].binding >= _OPERATORS[token].binding
            ):
                output.append(op_stack.pop())
            op_stack.append(token)
            expects_operand = True
        elif not expects_operand and paren_stack and token[0] in ",)":
            function, n_arguments, outer_op_stack = paren_stack.pop()
            arity = _OPERATORS[function].arity if function in _OPERATORS else 0
            output += op_stack[::-1] + [function] * (0 < arity <= n_arguments)
            if token == "," and arity == 2:
                paren_stack.append((function, n_arguments + 1, outer_op_stack))
                op_stack, expects_operand = [], True
            elif token != "," and n_arguments >= arity and (arity or token == ")"):
                op_stack = outer_op_stack
            else:
                return None
        else:
            return None
    return None if expects_operand or paren_stack else output + op_stack[::-1]
