"""Parse and score SPDX licence expressions, e.g. ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Apache-2.0``."""

from __future__ import annotations

import re
from collections.abc import Callable

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
# An exception grants additional permissions, so the licence's restriction score is scaled down by this factor.
WITH_EXCEPTION_FACTOR = 0.75

# SPDX exceptions are recognizable by name, e.g. Classpath-exception-2.0 or Linux-syscall-note.
_EXCEPTION_PATTERN = re.compile(r"\b(exception|note)\b", re.IGNORECASE)
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")


class ExpressionError(ValueError):
    """Raised when a licence expression is malformed."""


def extract_leading_expression(line: str) -> str:
    """Return the expression at the start of a line, dropping any trailing text such as a notice."""
    depth, is_complete = 0, False
    for token in _TOKEN_PATTERN.finditer(line):
        is_operator = token[0].upper() in PRECEDENCE
        if is_complete and not is_operator:
            return line[: token.start()].strip()
        depth += (token[0] == "(") - (token[0] == ")")
        is_complete = depth == 0 and not is_operator
    return line.strip()


def to_postfix(expression: str) -> list[str]:
    """Return identifiers and uppercased operators in postfix order, using Dijkstra's shunting-yard algorithm."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN_PATTERN.findall(expression):
        operator = token.upper()
        if expects_operand == (operator in PRECEDENCE or token == ")"):
            raise ExpressionError(f"Unexpected {token!r}.")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(operator, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(operator)
                expects_operand = True
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ExpressionError("A bracket is closed that was not opened.")
    if expects_operand or "(" in operator_stack:
        raise ExpressionError("The expression is unfinished.")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str], get_restriction: Callable[[str], float]) -> float:
    """Score how much an expression restricts reuse: AND takes the stricter operand and OR the more permissive one."""
    stack: list[str | float] = []

    def resolve(operand: str | float) -> float:
        return get_restriction(operand) if isinstance(operand, str) else operand

    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (max if token == "AND" else min)(resolve(left), resolve(right))
            )
        elif isinstance(left, str) and isinstance(right, str):
            stack.append(
                (WITH_EXCEPTION_FACTOR if _EXCEPTION_PATTERN.search(right) else 1)
                * resolve(left)
            )
        else:
            raise ExpressionError("WITH joins one licence to one exception.")
    return resolve(stack.pop())
