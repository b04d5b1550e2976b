"""Reference implementation that evaluates formulas row by row using Python arithmetic."""

import ast
import math
import operator
import re

_BINARY_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: operator.truediv,
    ast.FloorDiv: operator.floordiv,
    ast.Mod: operator.mod,
    ast.Pow: math.pow,
}
_UNARY_OPERATORS = {ast.UAdd: operator.pos, ast.USub: operator.neg}
_SINGLE_ARG_FUNCTIONS = {"abs": abs, "round": round}
_VARIADIC_FUNCTIONS = {"min": min, "max": max}


def reference_evaluate_formula(formula, variables):
    """Evaluate a formula, returning None if it is invalid or 0 if any intermediate or final value is non-finite."""
    if re.search(r"\b0[box]", formula or "", re.IGNORECASE):
        return None
    try:
        value = _evaluate_node(
            ast.parse((formula or "").strip(), mode="eval").body, variables
        )
    except (SyntaxError, KeyError):
        return None
    return value if math.isfinite(value) else 0.0


def _evaluate_node(node, variables):
    if isinstance(node, ast.Constant) and type(node.value) in (int, float):
        return float(node.value)
    if isinstance(node, ast.Name):
        return math.nan if variables[node.id] is None else variables[node.id]
    if isinstance(node, ast.BinOp):
        function, children = _BINARY_OPERATORS[type(node.op)], [node.left, node.right]
    elif isinstance(node, ast.UnaryOp):
        function, children = _UNARY_OPERATORS[type(node.op)], [node.operand]
    elif (
        isinstance(node, ast.Call)
        and isinstance(node.func, ast.Name)
        and node.args
        and not node.keywords
    ):
        function, children = (
            _SINGLE_ARG_FUNCTIONS if len(node.args) == 1 else _VARIADIC_FUNCTIONS
        )[node.func.id], node.args
    else:
        raise KeyError(type(node))
    operands = [_evaluate_node(child, variables) for child in children]
    try:
        return (
            float(function(*operands))
            if all(map(math.isfinite, operands))
            else math.nan
        )
    except (ArithmeticError, ValueError):
        return math.nan
