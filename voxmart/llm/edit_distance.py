"""Spark SQL expressions for bounded edit distance.

See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
"""

from __future__ import annotations

MAX_BAND = 30

# String length at which the linear-time banded algorithm outperforms the quadratic built-in.
_LONG_STRING_CHARS = 4096

# In characters: segment length, length of the anchor that must match at a split point, and its maximum offset.
_PART, _ANCHOR, _DRIFT = 48, 12, 64


def _let(name: str, value: str, body: str) -> str:
    """Emulate a local variable in SQL, using a lambda over a one-element array to evaluate `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _common_affix_length(side: str, a: str, b: str, max_length: str) -> str:
    """Build SQL to binary search for the common prefix (`left`) or suffix (`right`) length, up to `max_length`."""
    candidate = "_known + shiftleft(1, _bit)"
    search = f"""aggregate(
        sequence(int(log2(_most + 1)), 0, -1), 0,
        (_known, _bit) -> IF({candidate} <= _most AND {side}({a}, {candidate}) = {side}({b}, {candidate}), {candidate}, _known))"""
    return _let("_most", max_length, search)


def banded_distance(a: str, b: str, band: int) -> str:
    """Build SQL for the edit distance between two string columns, capped at `band + 1`.

    The common prefix and suffix are stripped. Then, for each character of `b`, the deltas between the
    `2 * band + 1` matrix cells around the diagonal are updated in parallel as two 64-bit vectors:
    `up` marks cells that are one more than the cell above, and `down` those that are one less.
    """
    if not 0 <= band <= MAX_BAND:
        raise ValueError(f"The band must be between 0 and {MAX_BAND}.")
    width = 2 * band + 1
    mask = f"{2**width - 1}L"
    match_bits = " | ".join(
        f"IF(get(_a, _at + {bit - band}) = _b[_at], {2**bit}L, 0L)"
        for bit in range(width)
    )
    diagonal_zero = (
        f"((((_equal & _s.up) + _s.up) ^ _s.up) | _equal | _s.down) & {mask}"
    )
    horizontal_positive = "(_s.down | ~(_free | _s.up))"
    next_state = f"""named_struct(
        'up', ((_free & _s.up) | ~(shiftright(_free, 1) | {horizontal_positive})) & {mask},
        'down', shiftright(_free, 1) & {horizontal_positive},
        'cost', _s.cost + 1 - getbit(_free, {band} + size(_a) - size(_b)))"""
    initial_state = f"""named_struct(
        'up', {2**width - 2**band}L, 'down', {2**band - 1}L, 'cost', abs(size(_a) - size(_b)))"""
    step = _let("_free", _let("_equal", match_bits, diagonal_zero), next_state)
    distance = f"""aggregate(
        sequence(0, size(_b)), {initial_state},
        (_s, _at) -> IF(_s.cost > {band} OR _at = size(_b), _s, {step}),
        _s -> least(_s.cost, {band + 1}))"""

    for name, text in (("_a", a), ("_b", b)):
        trimmed = f"substr({text}, _head + 1, length({text}) - _head - _tail)"
        distance = _let(
            name,
            _let("_middle", trimmed, "IF(_middle = '', array(), split(_middle, ''))"),
            distance,
        )
    min_length = f"least(length({a}), length({b}))"
    distance = _let(
        "_tail", _common_affix_length("right", a, b, f"{min_length} - _head"), distance
    )
    return _let("_head", _common_affix_length("left", a, b, min_length), distance)


def segmented_distance_bound(a: str, b: str, max_edits: str) -> str:
    """Build SQL for a linear-time upper bound on the edit distance between two string columns.

    Both strings are split at short matching anchors, and the segment distances are summed. The scan stops
    early and returns null if the running total exceeds `max_edits` or no anchor matches for eight segments.
    """

    def slice_as_latin1(encoded: str, start: str, num_chars: str) -> str:
        return f"decode(substr({encoded}, 4 * ({start}) + 1, 4 * ({num_chars})), 'ISO-8859-1')"

    def decode_segment(encoded: str, start: str, end: str) -> str:
        # Prepend a space so that the decoder does not strip a leading byte order mark.
        return f"decode(concat(X'00000020', substr({encoded}, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    def advance_to(pos_a: str, pos_b: str) -> str:
        distance = "IF(_left = _right, 0, levenshtein(_left, _right))"
        cost = _let(
            "_left",
            decode_segment("_a", "_s.a", pos_a),
            _let("_right", decode_segment("_b", "_s.b", pos_b), distance),
        )
        return f"named_struct('a', {pos_a}, 'b', {pos_b}, 'cost', _s.cost + {cost})"

    def should_abort(pos_a: str, pos_b: str) -> str:
        return f"_s.cost > {max_edits} OR greatest({pos_a} - _s.a, {pos_b} - _s.b) > {8 * _PART}"

    anchor_pos = f"instr({slice_as_latin1('_b', '_from', 2 * _DRIFT + _ANCHOR)}, {slice_as_latin1('_a', '_at', _ANCHOR)})"
    step = _let(
        "_found",
        anchor_pos,
        f"IF(_found = 0, _s, {advance_to('_at', '_from + shiftright(_found - 1, 2)')})",
    )
    step = _let("_from", f"_s.b + greatest(0, _at - _s.a - {_DRIFT})", step)
    lengths = ("shiftright(length(_a), 2)", "shiftright(length(_b), 2)")
    distance = f"""aggregate(
        sequence(0, {lengths[0]}, {_PART}), named_struct('a', 0, 'b', 0, 'cost', 0),
        (_s, _at) -> IF(_at = 0 OR {should_abort("_at", "_s.b")}, _s, {step}),
        _s -> IF({should_abort(*lengths)}, NULL, {advance_to(*lengths)}.cost))"""
    return _let(
        "_a", f"encode({a}, 'UTF-32')", _let("_b", f"encode({b}, 'UTF-32')", distance)
    )


def within_edit_distance(a: str, b: str, max_edits: str) -> str:
    """Build SQL to check that two string columns differ by at most `max_edits`, a column with no upper limit.

    Long strings are checked with the segmented upper bound first, then with the widest band. The rest fall
    back to Spark's quadratic-time `levenshtein`, after stripping the common prefix and suffix.
    """
    trimmed = ", ".join(
        f"substr({text}, _head + 1, length({text}) - _head - _tail)" for text in (a, b)
    )
    min_length = f"least(length({a}), length({b}))"
    is_match = _let(
        "_tail",
        _common_affix_length("right", a, b, f"{min_length} - _head"),
        f"levenshtein({trimmed}, {max_edits}) >= 0",
    )
    return f"""CASE WHEN length({a}) > {16 * _PART} AND {segmented_distance_bound(a, b, max_edits)} <= {max_edits} THEN true
                    WHEN length({a}) >= {_LONG_STRING_CHARS} AND {banded_distance(a, b, MAX_BAND)} <= least({max_edits}, {MAX_BAND})
                    THEN true ELSE {_let("_head", _common_affix_length("left", a, b, min_length), is_match)} END"""
