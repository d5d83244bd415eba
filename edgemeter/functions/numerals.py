"""Regular expressions for validating numeric fields in log lines.

Casting is too lenient for validation: Spark accepts whitespace around integers and literals such as
``inf``, which the log format does not allow. Every matching string can be cast to its type.
"""


def _bounded_digits_regex(max_value: int) -> str:
    """Build a regex matching unsigned integers up to ``max_value``.

    A match has fewer digits, has a smaller digit at the first differing position, or is equal.
    """
    digits = str(max_value)
    less_than_patterns = [
        rf"{digits[:i]}[0-{int(digit) - 1}]\d{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([rf"\d{{1,{len(digits) - 1}}}", *less_than_patterns, digits])


def _integer_regex(bits: int) -> str:
    upper_bound = 2 ** (bits - 1)
    return rf"[+-]?0*(?:{_bounded_digits_regex(upper_bound - 1)})|-0*{upper_bound}"


_DECIMAL = r"(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++(?:\.\p{XDigit}*+)?|\.\p{XDigit}++)[pP][+-]?\d++"
_WHITESPACE = r"[\x00-\x20]*+"
_DOUBLE = rf"{_WHITESPACE}[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity){_WHITESPACE}"

# Each type's common format comes first as a fast path, so the full grammar is rarely tried.
NUMERIC_PATTERNS = {
    "int": rf"\d{{1,9}}|{_integer_regex(32)}",
    "bigint": rf"\d{{1,18}}|{_integer_regex(64)}",
    "double": rf"\d+\.\d+|{_DOUBLE}",
}
