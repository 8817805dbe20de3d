"""Removal of lines that stand, exactly or nearly, elsewhere in the corpus.

Lines are normalised to their lower-case words. Two lines that differ in few words have runs
of words in common, and the fewest such runs follow from the similarity. Each line is filed
under a sample of its runs, large enough for similar lines to meet, and compared with all lines
it meets. Runs that very many lines have tell little: a line is filed under more of its other
runs instead, unless it has too few of those. Of each connected group of similar lines, the first occurrence stays.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.columns import bound
from tidepool.llm.groups import connected_groups
from tidepool.llm.words import mixed, sequence_hashes, word_hashes, words
from tidepool.session import Steps, stored

RUN_WORDS = 3
RECALL = 0.99
LEAST_CHARS = 8
BLOCK_LINES = 256
SAMPLED = 32
ROWS_AT_ONCE = 50_000
TEXTS_AT_ONCE = 2_000
PAIRS_AT_ONCE = 1_000
WORDS_AT_ONCE = 200_000
PART_CHARS = 1_000_000
CELLS = 512
BITS = [f"bits{i}" for i in range(4)]
LINE_COLUMNS = f"id long, row long, line_no int, line long, size int, {', '.join(f'{b} long' for b in BITS)}, runs array<long>"


def edit_similarity(a: list[str], b: list[str]) -> float:
    """One minus the edit distance of two word lists over the longer one's length.

    Myers' bit-parallel algorithm keeps a whole column of the distance table in two integers.
    """
    if not a or not b:
        return float(len(a) == len(b))
    masks: dict[str, int] = {}
    for i, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for word in b:
        match = masks.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right = right << 1 | 1
        up, down = (left << 1 | ~(diagonal | right)) & full, right & diagonal & full
    return 1 - distance / max(len(a), len(b))


def _edits(size, similarity: float):
    """The most edits between similar lines of which the longer has ``size`` words."""
    return np.floor((1 - similarity) * size + 1e-9).astype(int)


@lru_cache(maxsize=4096)
def least_shared(size: int, similarity: float) -> dict[int, int]:
    """The fewest runs, by their number of words, that a line of ``size`` words shares with a similar one.

    ``e`` edits leave at least ``size - e`` words in at most ``e + 1`` stretches. The other line
    is as long or longer.
    """
    least: dict[int, int] = {}
    for longer in itertools.count(size):
        edits = int(_edits(longer, similarity))
        if longer - edits > size:
            return least
        if edits:
            equal, stretches = longer - edits, edits + 1
            run = min(RUN_WORDS, -(-equal // stretches))
            shared = equal - (run - 1) * stretches
            least[run] = min(least.get(run, shared), shared)


def _rates(shared: np.ndarray) -> np.ndarray:
    """Share of its runs to file a line under, so that one of ``shared`` runs is taken with a probability of ``RECALL``."""
    return np.where(shared <= 3, 1, 1 - (1 - RECALL) ** (1 / np.maximum(shared, 1)))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the hashes are in ``known``, which is in order."""
    marks = np.zeros(1 << 20, bool)
    last = np.uint64(len(marks) - 1)
    marks[known & last] = True
    found = marks[values & last]
    maybe = np.flatnonzero(found)
    found[maybe] = known[np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)] == values[maybe]
    return found


def _told_apart(runs: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """``runs`` with another hash for each further copy of a run in its line."""
    keys = runs ^ mixed(np.arange(owners.max(initial=0) + 1, dtype=np.uint64), 17)[owners]
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return runs
    # Only the runs that may have copies are put in order.
    found = np.flatnonzero(_among(keys, again))
    order = found[np.lexsort((runs[found], owners[found]))]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(runs[order]) != 0) | (np.diff(owners[order]) != 0)
    places = np.arange(len(order))
    copy = (places - np.maximum.accumulate(np.where(new, places, 0))).astype(np.uint64)
    runs = runs.copy()
    runs[order] = np.where(new, runs[order], mixed(runs[order] + copy, 11))
    return runs


def _filed_lines(
    texts: list[str], similarity: float, least_words: int, frequent: np.ndarray = np.zeros(0, np.uint64),
) -> tuple[np.ndarray, pd.DataFrame]:
    """Every line that is long enough: its text's place, and number, hash, size, word bits and runs.

    Lines are filed under ``frequent`` runs, which are in order, only if these may be all that
    they share with a similar line. Such a line takes all its runs, so that two of them meet, and
    any other shares enough of the remaining ones with it.
    """
    joined = "\n".join(texts)
    values, _, lines = word_hashes(joined)
    counts = np.bincount(lines)
    enough = counts >= least_words
    short = np.flatnonzero(~enough & (counts > 0))
    if len(short):
        written = joined.split("\n")
        enough[short] = [sum(map(len, words(written[i]))) >= LEAST_CHARS for i in short]
    kept = enough[lines]
    values, lines = values[kept], lines[kept]
    numbers, owners, sizes = np.unique(lines, return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    # A word flips one of 256 bits, so an edit changes two bits at most.
    flips = np.zeros((len(values), len(BITS)), np.uint64)
    flips[np.arange(len(values)), (values >> np.uint64(6) & np.uint64(3)).astype(int)] = np.uint64(1) << (values & np.uint64(63))
    bits = np.bitwise_xor.reduceat(flips, starts, axis=0) if len(sizes) else flips

    known, which = np.unique(sizes, return_inverse=True)
    least = [least_shared(int(n), similarity) for n in known]
    runs, holders = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for length in sorted(set().union(*least)):
        first = np.arange(len(values) - length + 1)
        first = first[owners[first] == owners[first + length - 1]]
        run = np.zeros(len(first), np.uint64)
        for i in range(length):
            run = mixed(run ^ values[first + i], i + 1)
        holder = owners[first]
        run = _told_apart(run, holder)
        shared = np.array([s.get(length, 0) for s in least])[which]
        often = _among(run, frequent)
        others = shared - np.bincount(holder[often], minlength=len(numbers))
        taken = (run >> np.uint64(11)) * 2.0**-53 < np.where(shared > 0, _rates(others), 0)[holder]
        taken &= ~often | (others <= 0)[holder]
        runs.append(run[taken])
        holders.append(holder[taken])
    holder = np.concatenate(holders)
    order = np.argsort(holder, kind="stable")
    run = np.concatenate(runs)[order].view(np.int64)
    ends = np.cumsum(np.bincount(holder, minlength=len(numbers)))
    first_lines = np.cumsum([0, *[t.count("\n") + 1 for t in texts]])
    text = np.searchsorted(first_lines, numbers, side="right") - 1
    return text, pd.DataFrame({
        "line_no": numbers - first_lines[text], "line": sequence_hashes(values, sizes).view(np.int64), "size": sizes,
        **dict(zip(BITS, bits.view(np.int64).T, strict=True)), "runs": pd.Series([run[a:b] for a, b in zip([0, *ends], ends)], dtype=object),
    })


def _lines(similarity: float, least_words: int, frequent: np.ndarray = np.zeros(0, np.uint64)):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // PART_CHARS):
                text, found = _filed_lines(part.tolist(), similarity, least_words, frequent)
                places = part.index.to_numpy()[text]
                # The copies of a line would only be filed again.
                found["runs"] = found["runs"].where(~found["line"].duplicated(), None)
                yield found.assign(id=batch["id"].to_numpy()[places], row=batch["row"].to_numpy()[places])

    return lines


def _frequent_runs(texts: DataFrame, similarity: float, least_words: int) -> np.ndarray:
    """Runs that more than some ``BLOCK_LINES`` different lines have, judged by one text in ``SAMPLED``.

    They are few, as each stands for that many lines. Which runs are found changes the work, not the result.
    """
    sample = texts.where(F.pmod(F.xxhash64("row"), F.lit(SAMPLED)) == 0)
    lines = sample.mapInPandas(_lines(similarity, least_words), LINE_COLUMNS).where("runs is not null").dropDuplicates(["line"])
    runs = lines.select(F.explode("runs").alias("run")).groupBy("run").count().where(F.col("count") >= BLOCK_LINES // SAMPLED // 2)
    return np.sort(runs.select("run").toPandas()["run"].to_numpy(np.int64).view(np.uint64))


def _whole_groups(batches: Iterator[pd.DataFrame], by: str = "group", at_once: int = ROWS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The rows, which come sorted by ``by``, in large frames that never split a group."""
    held, count, least = [], 0, at_once
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= least:
            rows = pd.concat(held, ignore_index=True)
            end = int(np.searchsorted(rows[by].to_numpy(), rows[by].iloc[-1]))
            if end:
                yield rows.iloc[:end].reset_index(drop=True)
            held, count = [rows.iloc[end:]], len(rows) - end
            least = max(at_once, 2 * count)
    if count:
        yield pd.concat(held, ignore_index=True)


def _shared_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each line once for each of its runs that other lines have too, and the blocks to make of those lines."""
    for rows in _whole_groups(batches, "run"):
        run, line = rows["run"].to_numpy(), rows["line"].to_numpy()
        several = np.diff(run, prepend=run[0] - 1, append=run[-1] + 1) == 0
        several = several[1:] | several[:-1]
        run, line = run[several], line[several]
        order = np.lexsort((line, run))
        run, line = run[order], line[order]
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (line[1:] != line[:-1])
        run, line = run[new], line[new]
        _, which, lines = np.unique(run, return_inverse=True, return_counts=True)
        met = lines[which]
        yield pd.DataFrame({"run": run, "line": line, "blocks": -(-met // BLOCK_LINES)})[met > 1]


def _blocks_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each line's block among the lines of a run, and the blocks with lines that it is not joined with yet.

    Joined lines have the same ``root`` and lie side by side, so that most blocks hold lines of
    one root only. No two such blocks of the same root need each other.
    """
    for rows in _whole_groups(batches, "run"):
        rows = rows.sort_values(["run", "root", "line"], ignore_index=True)
        for _, own in rows.groupby("run"):
            root = own["root"].to_numpy()
            starts = np.arange(0, len(root), BLOCK_LINES)
            first, last = root[starts], root[np.minimum(starts + BLOCK_LINES, len(root)) - 1]
            for block, start in enumerate(starts):
                others = np.flatnonzero((first != last) | (first != first[block]) | (first[block] != last[block]))
                if len(others):
                    lines = own.iloc[start : start + BLOCK_LINES]
                    yield lines[["run", "line"]].assign(block=block, others=[others] * len(lines))


def _close_pairs(rows: pd.DataFrame, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within a group that their sizes and word bits allow to be similar.

    Lines of the same ``root``, if there is such a column, are known to belong together.
    """
    group, side, size = (rows[c].to_numpy() for c in ("group", "side", "size"))
    root = rows["root" if "root" in rows else "line"].to_numpy()
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    bits = rows[BITS].to_numpy().astype(np.uint64)
    a = np.arange(len(rows))
    for step in itertools.count(1):
        a = a[a + step < len(rows)]
        a = a[group[a] == group[a + step]]
        if not len(a):
            return
        b = a + step
        most = 2 * _edits(np.maximum(size[a], size[b]), similarity) - np.abs(size[a] - size[b])
        near = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=int) <= most
        near &= ((side[a] == 0) | (side[a] != side[b])) & (root[a] != root[b])
        yield a[near], b[near]


def _with_close_lines(similarity: float):
    """Leaves the lines of each group that may be similar to others in it.

    Groups are numbered anew by the lines left, as similar lines mostly meet under several runs:
    such groups become copies of each other.
    """

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            found = np.zeros(len(rows), bool)
            for a, b in _close_pairs(rows, similarity):
                found[a] = found[b] = True
            line, side = rows["line"].to_numpy()[found], rows["side"].to_numpy()[found]
            _, which = np.unique(rows["group"].to_numpy()[found], return_inverse=True)
            members = np.zeros(which.max(initial=-1) + 1, np.uint64)
            np.add.at(members, which, mixed(line.view(np.uint64), 19) * (side + 2).astype(np.uint64))
            yield pd.DataFrame({"line": line, "group": members[which].view(np.int64), "side": side})

    return close


def _distances(words: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, blocks: int) -> np.ndarray:
    """Edit distances of the lines ``a`` and ``b``, pair by pair; each ``a`` has its last word in block ``blocks``.

    The columns of :func:`edit_similarity` for all pairs at once, in blocks of 64 words, each of
    which hands its last difference to the next. Bits beyond a line's last word never reach
    the ones below.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes[b], kind="stable")
    a, b = a[order], b[order]
    mine = words[np.minimum(starts[a][:, None] + np.arange(64 * blocks), len(words) - 1)]
    one, last = np.uint64(1), np.uint64(63)
    end = ((sizes[a] - 1) % 64).astype(np.uint64)
    ups, downs = np.full((blocks, len(a)), ~np.uint64(0)), np.zeros((blocks, len(a)), np.uint64)
    distance = sizes[a].copy()
    for i, n in enumerate(np.searchsorted(-sizes[b], -np.arange(sizes[b].max(initial=0)))):
        matches = np.packbits(mine[:n] == words[starts[b[:n]] + i][:, None], axis=1, bitorder="little").view("<u8")
        more, less = one, np.uint64(0)
        for block in range(blocks):
            up, down, match = ups[block, :n], downs[block, :n], matches[:, block]
            either, match = match | down, match | less
            diagonal = (((match & up) + up) ^ up) | match
            right, left = down | ~(diagonal | up), up & diagonal
            if block == blocks - 1:
                distance[:n] += (right >> end[:n] & one).astype(int) - (left >> end[:n] & one).astype(int)
            right, more = right << one | more, right >> last
            left, less = left << one | less, left >> last
            ups[block, :n], downs[block, :n] = left | ~(either | right), right & either
    found = np.empty_like(distance)
    found[order] = distance
    return found


def _share_enough(words: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs of lines have so many words in common, in any order, that they may be similar.

    Words are counted in ``CELLS`` cells by their hashes; an edit changes two counts by one at most.
    """
    sizes = np.diff(starts)
    lines, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    own = sizes[lines]
    at = np.arange(own.sum()) + np.repeat(starts[lines] - np.cumsum(own) + own, own)
    cells = np.repeat(np.arange(len(lines)) * CELLS, own) + (words[at] % np.uint64(CELLS)).astype(int)
    counts = np.bincount(cells, minlength=len(lines) * CELLS).astype(np.int32).reshape(-1, CELLS)
    apart = np.abs(counts[place[: len(a)]] - counts[place[len(a) :]]).sum(1)
    return apart <= 2 * _edits(np.maximum(sizes[a], sizes[b]), similarity) - np.abs(sizes[a] - sizes[b])


def _most_edits(words: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A bound that no pair's edit distance exceeds; ``a`` are the shorter lines.

    Words are compared from the front up to the point that suits the pair best, and from the back beyond it.
    """
    own, other = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
    first = np.cumsum(own) - own
    places = np.arange(own.sum())
    mine = words[places + np.repeat(starts[a] - first, own)]
    front = mine != words[places + np.repeat(starts[b] - first, own)]
    back = mine != words[places + np.repeat(starts[b + 1] - own - first, own)]
    saved = np.cumsum(front.astype(int) - back)
    before = np.where(first > 0, saved[first - 1], 0)
    return other - own + np.add.reduceat(back, first, dtype=int) + np.minimum(np.minimum.reduceat(saved, first) - before, 0)


def _clearly_similar(words: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs of lines are similar by :func:`_most_edits` already; others may be, too."""
    sizes = np.diff(starts)
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    parts = np.flatnonzero(np.diff(np.cumsum(sizes[a]) // WORDS_AT_ONCE)) + 1
    most = [_most_edits(words, starts, x, y) for x, y in zip(np.split(a, parts), np.split(b, parts), strict=True) if len(x)]
    return 1 - np.concatenate([np.zeros(0, int), *most]) / sizes[b] >= similarity


def _similar(words: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs of lines are similar; ``starts`` tells where each line's words start, and where the last end."""
    sizes = np.diff(starts)
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    found = np.zeros(len(a), bool)
    needed = -(-sizes[a] // 64)
    # The word bits tell little about long lines, which take the longest to compare.
    long = np.flatnonzero(needed > 1)
    for pairs in np.split(long, range(PAIRS_AT_ONCE, len(long), PAIRS_AT_ONCE)):
        needed[pairs] *= _share_enough(words, starts, a[pairs], b[pairs], similarity)
    for blocks in np.unique(needed[needed > 0]).tolist():
        pairs = np.flatnonzero(needed == blocks)
        if blocks <= 8 and len(pairs) > 16 * blocks:
            found[pairs] = 1 - _distances(words, starts, a[pairs], b[pairs], blocks) / sizes[b[pairs]] >= similarity
            continue
        for i in pairs:
            x, y = (words[starts[line] : starts[line + 1]].tolist() for line in (a[i], b[i]))
            found[i] = edit_similarity(x, y) >= similarity
    return found


def _apart(rows: pd.DataFrame, similarity: float, tops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of :func:`_close_pairs`, many at a time, without those whose ``tops`` are equal by then."""
    held, count = [], 0
    for a, b in _close_pairs(rows, similarity):
        apart = tops[a] != tops[b]
        held.append((a[apart], b[apart]))
        count += int(apart.sum())
        if count >= PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _links(similarity: float):
    """Compares the lines of each group; gives one link, between their known roots, for each line that joins others."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, at_once=TEXTS_AT_ONCE):
            line = rows["line"].tolist()
            values, _, owners = word_hashes("\n".join(rows["written"]))
            starts = np.searchsorted(owners, np.arange(len(rows) + 1))
            root = {x: x for x in line}

            def top(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            tops = np.array(line)
            # Most pairs that are alike differ in few places. Joined first, they spare others the full comparison.
            for test in (_clearly_similar, _similar):
                for a, b in _apart(rows, similarity, tops):
                    alike = test(values, starts, a, b, similarity)
                    for i, j in zip(a[alike].tolist(), b[alike].tolist(), strict=True):
                        x, y = top(line[i]), top(line[j])
                        root[max(x, y)] = min(x, y)
                    tops[:] = [top(x) for x in line]
            known = dict(zip(line, rows["root"].tolist(), strict=True))
            joined = [x for x in root if root[x] != x]
            yield pd.DataFrame({"a": [known[x] for x in joined], "b": [known[top(x)] for x in joined]}, dtype="int64")

    return links


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def repeated_lines(documents: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """``row`` and ``line_no`` (from 0) of every line that repeats an earlier one.

    ``documents`` has a ``row`` number that no other row has, ``doc_id`` and ``text``. Earlier
    means a smaller ``doc_id`` (null comes last), then a smaller ``row``, then a smaller line
    number. Lines are told apart by 64-bit hashes.

    Lines of fewer than ``least_words`` words are left alone if they also have fewer than eight
    letters and digits. Equal lines are always found. Of two similar lines, those of up to
    eleven words are always found at the default similarity, longer ones at least 99 times in
    100. Many lines with a run of words in common are compared in pairs of blocks of bounded
    size on many tasks; that work grows with the square of their number.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "row", "text")
    steps = Steps()
    frequent_runs = _frequent_runs(texts, similarity, least_words)
    lines = steps.store(texts.mapInPandas(_lines(similarity, least_words, frequent_runs), LINE_COLUMNS), "lines")
    shared = steps.store(
        lines.select(F.explode("runs").alias("run"), "line").repartition("run").sortWithinPartitions("run")
        .mapInPandas(_shared_runs, "run long, line long, blocks int"), "shared-runs", ROWS_AT_ONCE)
    distinct = steps.store(
        lines.groupBy("line").agg(F.min(F.struct("id", "row", "line_no")).alias("first"), F.count("*").alias("n"), F.first(F.struct("size", *BITS)).alias("l"))
        .select("line", "first", "n", "l.*"), "distinct-lines")
    places = stored(lines.select("row", "line_no", "line"), "line-places")
    steps.drop("lines")

    def linked(visits: DataFrame, known: DataFrame) -> DataFrame:
        """Links between the roots of similar lines that visit the same group; ``known`` has the ``root`` of each line."""
        about = ["line", "size", "root", *BITS]
        close = steps.store(
            _by_group(visits.join(known.select(about), "line"))
            .mapInPandas(_with_close_lines(similarity), "line long, group long, side int"), "close-lines", ROWS_AT_ONCE)
        met = close.groupBy("line").agg(F.collect_set(F.struct("group", "side")).alias("visits"))
        line = [*about, "visits"]
        # Stored, so that Spark knows its size: the texts need no shuffle for a few lines.
        wanted = steps.store(
            known.join(met, "line").groupBy(F.col("first.row").alias("row")).agg(F.collect_list(F.struct("first.line_no", *line)).alias("wanted")), "wanted-lines")
        steps.drop("close-lines")
        # The text is split once, however many of its lines are wanted.
        with_text = lambda lines: F.transform("wanted", lambda w: F.struct(*[w[c].alias(c) for c in line], F.get(lines, w.line_no).alias("written")))
        # Stored, so that the shuffled texts go before their lines are dealt to all groups.
        written = steps.store(
            texts.select("row", "text").join(wanted, "row").select(F.inline(bound(F.split("text", "\n"), with_text))), "written-lines")
        steps.drop("wanted-lines")
        compared = written.select("*", F.inline("visits")).drop("visits")
        links = steps.store(_by_group(compared).mapInPandas(_links(similarity), "a long, b long"), "similar-lines")
        steps.drop("written-lines")
        return links

    # Lines of a frequent run are first dealt into blocks in two ways, which joins most of those that are similar.
    deals = F.explode(F.sequence(F.lit(0), F.when(F.col("blocks") > 1, 1).otherwise(0))).alias("deal")
    visits = shared.select("line", "run", "blocks", deals).select(
        "line", F.xxhash64("run", "deal", F.pmod(F.xxhash64("line", "run", "deal"), F.col("blocks"))).alias("group"), F.lit(0).alias("side"))
    roots = connected_groups(linked(visits, distinct.withColumn("root", F.col("line")))).withColumnRenamed("node", "line")
    steps.drop("similar-lines")
    frequent = shared.where("blocks > 1")
    if not frequent.isEmpty():
        # Then each block meets all others that have lines not joined with its own.
        known = steps.store(
            distinct.join(frequent, "line", "left_semi").join(roots, "line", "left").withColumn("root", F.coalesce("root", "line")), "frequent-lines")
        apart = frequent.select("run", "line").join(known.select("line", "root"), "line").repartition("run").sortWithinPartitions("run")
        low, high = F.least("block", "other"), F.greatest("block", "other")
        visits = (
            apart.mapInPandas(_blocks_apart, "run long, line long, block int, others array<int>").select("run", "line", "block", F.explode("others").alias("other"))
            .select("line", F.xxhash64("run", low, high).alias("group"), F.signum(F.col("block") - F.col("other")).cast("int").alias("side"))
        )
        merged = connected_groups(linked(visits, known)).select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = roots.join(merged, "root", "left").select("line", F.coalesce("top", "root").alias("root")).union(merged)
        steps.drop("similar-lines", "frequent-lines")
    steps.drop("shared-runs")

    # Most lines stand once and are like no other; only the rest is grouped.
    members = roots.union(roots.select("root", "root").distinct())
    grouped = steps.store(
        distinct.join(members, "line", "left").where("root is not null or n > 1")
        .select("line", "first", "n", F.coalesce("root", "line").alias("root")), "grouped-lines")
    steps.drop("distinct-lines")
    keepers = grouped.groupBy("root").agg(F.min("first").alias("keeper"))
    repeated = stored(grouped.join(keepers, "root").select("line", "keeper.row", "keeper.line_no"), "repeated-lines")
    steps.drop("grouped-lines")
    keeper = repeated.select("line", F.struct("row", "line_no").alias("keeper"))
    return places.join(keeper, "line").where(F.struct("row", "line_no") != F.col("keeper")).select("row", "line_no")


def _without_lines(text: Column, gone: Column) -> Column:
    """``text`` without the lines whose numbers, in ascending order, are in ``gone``."""

    def between(lines: Column, ends: Column) -> Column:
        kept = F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.slice(
            lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))
        return F.array_join(F.flatten(kept), "\n")

    return bound(F.split(text, "\n"), lambda lines: bound(
        F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))), lambda ends: between(lines, ends)))


def without_repeated_lines(
    documents: DataFrame, similarity: float = 0.8, least_words: int = 5, keep_emptied: bool = True,
) -> DataFrame:
    """``documents`` with the lines of :func:`repeated_lines` taken out of ``text``.

    All columns stay as they are, and so do all rows, unless ``keep_emptied`` is false: then
    documents whose every word stood in a repeated line go too. Null texts stay null. Rows
    without a ``doc_id`` or with a repeated one are documents like any others.
    """
    rows = stored(documents.select(F.struct("*").alias("source"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    gone = repeated_lines(rows.select("row", "source.doc_id", "source.text"), similarity, least_words)
    gone = gone.groupBy("row").agg(F.sort_array(F.collect_set("line_no")).alias("gone"))
    left = F.when(F.col("gone").isNull(), F.col("source.text")).otherwise(_without_lines(F.col("source.text"), F.col("gone")))
    joined = rows.join(gone, "row", "left").select("source", left.alias("left"), "gone")
    if not keep_emptied:
        joined = joined.where(F.col("gone").isNull() | F.col("left").rlike(r"[\p{L}\p{N}]"))
    return joined.select(*[F.col("left" if c == "text" else f"source.`{c}`").alias(c) for c in documents.columns])
