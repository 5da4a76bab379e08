"""Regular expressions over formula text, in Java's dialect.

``(?U)`` makes ``\\b``, ``\\w`` and ``\\s`` Unicode-aware, so a function name preceded by a
non-ASCII letter is not a call and a no-break space may sit before the bracket.
"""

import re


def call_pattern(names) -> str:
    """A call to any of ``names``: the name in any case at a word start, optional white
    space, then ``(``. The first group holds the name as written."""
    alternatives = "|".join(re.escape(n) for n in sorted(names, key=lambda n: (-len(n), n)))
    return r"(?iU)\b(" + alternatives + r")\s*\("


# Any arithmetic sign: + - * / ^ (unary and exponent signs included, & and comparisons not).
OPERATOR_CLASS = r"[-+*/^]"

# Whole-word volatile function names, with or without a bracket ("pay now" matches).
VOLATILE_WORD = r"(?iU)\b(NOW|TODAY|RAND|RANDBETWEEN)\b"

# Function names as discovered: an upper-case A-Z/_ run directly followed by "(".
FUNCTION_NAME = r"([A-Z_]+)\("

# White space in the Unicode sense (the no-break space included) for RE2, whose \s is
# ASCII-only; the reference SQL of the analyses uses it where Java's (?U)\s is used here.
SQL_WHITE_SPACE = "[\\s\\x0b\\x{85}\\p{Z}]"
