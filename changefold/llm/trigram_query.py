"""Which trigrams must a text contain for a regular expression to match?

``trigram_query`` reads a pattern and returns a Boolean query over lower-case
trigrams that every matching text satisfies:

* a string: the text contains this trigram;
* ``("and", parts)`` and ``("or", parts)``;
* ``None``: any text may match, so the pattern has to scan everything.
"""

from __future__ import annotations

import re

Query = str | tuple | None

# Strings tracked at once while reading a pattern; beyond it, what is known so far is put into the query.
MOST_STRINGS = 64


def _and(parts: list[Query]) -> Query:
    known = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not known else known[0] if len(known) == 1 else ("and", tuple(known))


def _or(parts: list[Query]) -> Query:
    if any(p is None for p in parts):
        return None
    known = list(dict.fromkeys(parts))
    return known[0] if len(known) == 1 else ("or", tuple(known))


def _of_strings(strings: set[str]) -> Query:
    """One of ``strings`` occurs in the text.  A string whose trigrams include all of another's adds nothing."""
    needs = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    least = [n for n in needs if not any(other < n for other in needs)]
    return _or([_and(sorted(n)) for n in sorted(least, key=sorted)])


def _characters(items: list) -> set[str] | None:
    """The lower-case characters of a class such as ``[a-f]``, unless it is large or negated."""
    found: set[str] = set()
    for kind, value in items:
        if str(kind) == "LITERAL":
            found.add(chr(value).lower())
        elif str(kind) == "RANGE" and value[1] - value[0] < 4:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= 4 else None


def _read(items: list) -> tuple[set[str] | None, Query]:
    """The strings a sequence can match, if they are few, and the query for what comes besides."""
    strings: set[str] | None = {""}
    needed: list[Query] = []
    whole = True
    for kind, value in items:
        kind = str(kind)
        own: set[str] | None = None
        query: Query = None
        if kind == "LITERAL":
            own = {chr(value).lower()}
        elif kind == "IN":
            own = _characters(value)
        elif kind == "SUBPATTERN":
            own, query = _read(value[-1])
        elif kind == "BRANCH":
            read = [_read(branch) for branch in value[1]]
            if all(s is not None for s, _ in read):
                own = set().union(*(s for s, _ in read))
            else:
                query = _or([_and([_of_strings(s) if s is not None else None, q]) for s, q in read])
        elif kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, repeated = value
            inner, inner_query = _read(repeated)
            if (least, most) == (0, 1) and inner is not None:
                own = inner | {""}
            elif least == most and inner is not None and len(inner) ** least <= MOST_STRINGS:
                own = {""}
                for _ in range(least):
                    own = {a + b for a in own for b in inner}
            elif least:
                query = _and([_of_strings(inner) if inner is not None else None, inner_query])
        elif kind in ("AT", "ASSERT", "ASSERT_NOT"):
            own = {""}
        if own is not None and strings is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            needed += [_of_strings(strings), query]
            strings, whole = (own or {""}), False
    if whole:
        return strings, None
    return None, _and([*needed, _of_strings(strings)])


def trigram_query(pattern: str) -> Query:
    """The query for one pattern (syntax shared by Python and Java, groups and classes included)."""
    strings, query = _read(list(re._parser.parse(pattern)))
    return _of_strings(strings) if strings is not None else query


def trigrams_of(query: Query) -> set[str]:
    """All trigrams that a query names."""
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(trigrams_of, query[1]))
