"""Find licence notices by an exact set-similarity join of text blocks with templates.

A template is a published notice, or its first sentence. A block is a run of
consecutive words, at most WIDEST times as long as the template; it matches when
it holds at least a given share of the template's distinct words (containment)
and the words that tell the licence from its relatives. Words are ordered from
globally rare to frequent, so a matching block must hold one of a template's few
rarest words: only the surroundings of those words are compared.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import map_batches

# Phrases that name a licence by themselves: they match as consecutive words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Published notices, whole and by their first sentence: they match by containment.
# Each comes with the consecutive words that its relatives lack.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software":
        ("mit", "any person obtaining"),
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
    OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE.""": ("mit", "sublicense and or sell copies"),
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License.""": ("apache-2", "apache license version 2"),
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""":
        ("apache-2", "apache license version 2"),
    """Redistribution and use in source and binary forms, with or without modification, are permitted""":
        ("bsd", "source and binary forms"),
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
    FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE.""": ("bsd", "redistributions in binary form"),
    """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
    Public License""": ("gpl", "gnu general public license"),
    """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
    Public License for more details.""": ("gpl", "gnu general public license"),
    "This work is licensed under a Creative Commons Attribution-NonCommercial License":
        ("cc-by-nc", "attribution noncommercial"),
    "This work is licensed under a Creative Commons Attribution-Non-Commercial License":
        ("cc-by-nc", "attribution non commercial"),
}
LEAST_CONTAINMENT = 0.8
# Names, versions and comment marks stand between the words of a real notice.
WIDEST = 2

# ASCII letters (lower-cased), digits and all bytes of other characters make up words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of any other non-ASCII characters."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


@dataclass
class Template:
    words: list[bytes]
    label: str
    phrase: bool
    telling: list[bytes] = field(default_factory=list)
    ordered: list[bytes] = field(default_factory=list)
    needed: int = 0
    prefix: frozenset = frozenset()

    def order(self, frequency: dict[bytes, int], containment: float) -> "Template":
        self.ordered = sorted(set(self.words), key=lambda w: (frequency.get(w, 0), w))
        share = 1.0 if self.phrase else containment
        self.needed = math.ceil(share * len(self.ordered) - 1e-9)
        self.prefix = frozenset(self.ordered[:len(self.ordered) - self.needed + 1])
        return self


def make_templates(phrases=PHRASES, notices=NOTICES) -> list[Template]:
    return [Template(license_words(text), label, True) for text, label in phrases.items()] \
        + [Template(license_words(text), label, False, license_words(telling))
           for text, (label, telling) in notices.items()]


def template_word_counts(docs: DataFrame, templates: list[Template]) -> dict[bytes, int]:
    """In how many documents of the whole corpus each template word occurs (a few hundred words)."""
    wanted = frozenset(w for t in templates for w in t.words)

    def start():
        counts = dict.fromkeys(wanted, 0)

        def step(rows):
            for text in rows.get("text", ()):
                for word in wanted.intersection(license_words(text)):
                    counts[word] += 1
            return None if rows else {"word": list(counts), "n": list(counts.values())}
        return step

    counted = map_batches(docs.select("text"), "word binary, n long", start, finish=True)
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_words(words: list[bytes], templates: list[Template]) -> tuple[list[tuple[int, str]], dict[str, float]]:
    """Places where a phrase stands, and the best containment of each label's notices."""
    places, labels = [], {}
    present = set(words)
    at: dict[bytes, list[int]] = {}
    for template in templates:
        hits = template.prefix & present
        # Length filter on the whole text, then each block around a rare word.
        if not hits or len(present) < template.needed:
            continue
        if template.needed > 1 and len(present.intersection(template.ordered)) < template.needed:
            continue
        if not at:
            rare = frozenset(w for t in templates for w in t.prefix) & present
            for i, word in enumerate(words):
                if word in rare:
                    at.setdefault(word, []).append(i)
        width = len(template.words)
        if template.phrase:
            # Any occurrence holds its first prefix word at a known offset.
            anchor = next(w for w in template.ordered if w in hits)
            offset = template.words.index(anchor)
            places += [(i - offset, template.label) for i in at.get(anchor, ())
                       if i >= offset and words[i - offset:i - offset + width] == template.words]
            continue
        if not present.issuperset(template.telling):
            continue
        best = max((n for _, _, n in matching_blocks(words, at, template)), default=0)
        if best:
            labels[template.label] = max(labels.get(template.label, 0.0), best / len(template.ordered))
    return places, labels


def matching_blocks(words: list[bytes], at: dict[bytes, list[int]], template: Template) -> list[tuple[int, int, int]]:
    """Blocks that match a notice: (start, end, distinct template words), end exclusive.

    `at` has the places of the template's rarest words. Each block is the shortest
    that ends at its last word and holds as many template words as any that does;
    of those with the same start, the fullest stays.
    """
    width, telling = WIDEST * len(template.words), template.telling
    wanted, size = frozenset(template.ordered), len(telling)
    regions: list[list[int]] = []
    for i in sorted(i for word in template.prefix for i in at.get(word, ())):
        if regions and i - width < regions[-1][1]:
            regions[-1][1] = i + width
        else:
            regions.append([max(0, i - width + 1), i + width])
    found: dict[int, tuple[int, int, int]] = {}
    for low, high in regions:
        inside: deque[int] = deque()
        counts: Counter = Counter()
        told = -1
        for i, word in enumerate(words[low:high], low):
            if word not in wanted:
                continue
            inside.append(i)
            counts[word] += 1
            if word == telling[-1] and i - size + 1 >= low and words[i - size + 1:i + 1] == telling:
                told = i - size + 1
            # Words too far back go; so do first words that stand again further on, up to the telling ones.
            while inside[0] <= i - width or (counts[words[inside[0]]] > 1 and inside[0] < told):
                first = words[inside.popleft()]
                counts[first] -= 1
                if not counts[first]:
                    del counts[first]
            if told >= inside[0] and len(counts) >= template.needed:
                start = inside[0]
                if start not in found or found[start][2] < len(counts):
                    found[start] = start, i + 1, len(counts)
    return list(found.values())


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None,
                  containment: float = LEAST_CONTAINMENT) -> DataFrame:
    """Licence phrases and notices in every document.

    Returns doc_id, n_words, n_base (places where a phrase stands, overlapping
    ones included), first_word and last_word (smallest and largest start of
    such a place, words counted from 0, else null), base_labels (of phrases),
    labels (of phrases and notices; both distinct, sorted, comma-joined) and score:
    1 with a phrase, else the best containment of a matching notice, else 0.
    Null texts count as empty. Only doc_id and text are read.
    """
    templates = templates or make_templates()
    frequency = template_word_counts(docs, templates)
    templates = [t.order(frequency, containment) for t in templates]

    def start():
        def step(rows):
            out = {name: [] for name in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                         "labels", "score")}
            for doc, text in zip(rows["doc_id"], rows["text"]):
                words = license_words(text)
                places, more = scan_words(words, templates)
                starts, base = [i for i, _ in places], {label for _, label in places}
                values = (doc, len(words), len(places), min(starts, default=None), max(starts, default=None),
                          ",".join(sorted(base)), ",".join(sorted(base | more.keys())),
                          1.0 if base else max(more.values(), default=0.0))
                for column, value in zip(out.values(), values):
                    column.append(value)
            return out
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double", start)
