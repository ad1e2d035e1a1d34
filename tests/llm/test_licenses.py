"""Named licences against plain counting, quoted passages against comparing every block with every template."""

from __future__ import annotations

import random
import re

from txnlens.llm import licenses


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _named(text):
    words = _words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def _quoted(text):
    words, half = _words(text), licenses.HALF_BLOCK
    blocks = [set(words[i:i + 2 * half]) for i in range(0, len(words), half)]
    sets = {label: set(_words(template)) for label, template in licenses.TEMPLATES.items()}
    shares = {label: max((len(own & block) / len(own) for block in blocks), default=0) for label, own in sets.items()}
    return {label: share for label, share in shares.items() if share >= licenses.CONTAINMENT}


def test_matches_plain_counting(spark, odd_docs, no_docs):
    draw = random.Random(5)
    names = ["MIT License", "mit-license", "Apache  License,", "CC BY-NC", "cc-by cc", "GNU General Public\nLicense", "license", "the", "of", "é", "software", "permitmit license"]
    filler = [f"word{i}" for i in range(300)] + "the of and to in software this that is copy use".split() * 20
    texts = [" ".join(draw.choice(names) for _ in range(draw.randint(0, 12))) for _ in range(300)]
    for label, template in licenses.TEMPLATES.items():
        for kept in (1.0, 0.85, 0.75, 0.5):
            own = [w if draw.random() < kept else draw.choice(filler) for w in template.split()]
            before, after = ([draw.choice(filler) for _ in range(draw.randint(0, 450))] for _ in range(2))
            texts.append(" ".join(before + own + after))
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for docs in (made, odd_docs):
        rows = {}
        for r in docs.select("doc_id", "text").collect():
            named, quoted = _named(r["text"]), _quoted(r["text"])
            labels = ",".join(sorted(set(quoted) | set(filter(None, named[-1].split(",")))))
            rows.setdefault(r["doc_id"], []).append((*named, labels, 1.0 if named[1] else max(quoted.values(), default=0.0)))
        got = {}
        for r in licenses.scan_licences(docs).collect():
            got.setdefault(r["doc_id"], []).append(tuple(r)[1:])
        assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in rows.items()}
    assert licenses.scan_licences(no_docs).collect() == []


def test_plan_has_no_python_step(odd_docs, capsys):
    licenses.scan_licences(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not re.search("python|arrow|pandas", plan, re.I)
