"""Each corpus operator on small made-up tables with odd rows, against plain computations."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from lakeward.llm import chat, exact_copies, jobs, languages, packing, pseudonyms, quality, repeated_lines, secrets

ODD_TEXTS = [None, "", " \t\n", "é", "A b\nc", "x " * 3000, "don't... 12,5 “q” it’s", "ABC abc. Abc!", "<|endoftext|> <|ENDOFTEXT|>", "中文 字", "é İ ΣΑΣ."]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)


def test_exact_copies(spark):
    texts = ODD_TEXTS + ["ab c", "a bc", "abc ", "a\x0bbc", "other", "other"]
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    expected = {(k, min(v)[1], len(v), min(v)[1] == k) for v in groups.values() for _, k in v}
    for everywhere in (True, False):
        found = exact_copies.exact_copies(documents(spark, texts), everywhere).collect()
        assert {tuple(r)[:4] for r in found} == expected
    assert exact_copies.without_exact_copies(documents(spark, texts)).count() == len(groups)


def test_repeated_lines(spark):
    r = random.Random(5)
    line = " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(40))
    texts = [line, line.replace(" ", " x", 1) + "\nshort", "Short \n\n" + line.upper(), None, "", "--\n--", "another line of text"]
    found = {(x.doc_id, x.line_no): x for x in repeated_lines.repeated_lines(documents(spark, texts)).collect()}
    assert {k for k, x in found.items() if not x.kept} == {(1, 0), (2, 0), (2, 2)}
    assert len({found[k].group_id for k in ((0, 0), (1, 0), (2, 2))}) == 1
    cleaned = {x.doc_id: x.text for x in repeated_lines.without_repeated_lines(documents(spark, texts)).collect()}
    assert (cleaned[0], cleaned[1], cleaned[2], cleaned[5], cleaned[3]) == (line, "short", "", "--\n--", None)


def test_repeated_lines_read_whole_words(spark):
    # made-up identifiers: equal in the first characters of each word only, or in nearly all
    r = random.Random(6)
    code = "".join(r.choice("0123456789abcdef") for _ in range(400))
    texts = ["id 1234567890123456", "id 1234567899999999", "andththwhwh.", "andththwhes.", code, "x" + code[1:], "key: " + code[:8] + code[::-1]]
    found = {x.doc_id: x.kept for x in repeated_lines.repeated_lines(documents(spark, texts)).collect()}
    assert [k for k, kept in sorted(found.items()) if not kept] == [5]


def test_quality_on_held_out_texts(spark):
    r = random.Random(1)

    def text(good):
        return " ".join(r.choice(["calm", "clear", "plain", "word"]) + ("" if good else "!!") for _ in range(30))

    rows = [(k, text(k % 2), k % 2) for k in range(200)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows[:120]] + [(1, None), (None, 1)], "doc_id long, label int")
    model = quality.train_quality(docs, labels)
    found = {x.doc_id: x.score for x in quality.score_quality(docs.unionByName(documents(spark, ODD_TEXTS, 1000)), model).collect()}
    assert all((found[k] >= 0.5) == bool(y) for k, _, y in rows[120:])
    assert all(0 <= found[1000 + k] <= 1 for k in range(len(ODD_TEXTS)))
    assert quality.without_low_quality(docs, model).count() == 100
    assert {x.score for x in quality.score_quality(docs, quality.train_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_languages_on_held_out_texts(spark):
    r = random.Random(2)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["schen", "ung", "für"]}
    rows = [(k, lang, " ".join(r.choice(parts[lang]) + r.choice(parts[lang]) for _ in range(20))) for k in range(80) for lang in parts]
    known = spark.createDataFrame(rows[:100] + [(0, None, "x"), (1, "aa", None)], "doc_id long, lang string, text string")
    models = languages.train_languages(known)
    docs = spark.createDataFrame([(k, t) for k, (_, _, t) in enumerate(rows[100:])], "doc_id long, text string")
    found = {x.doc_id: x.lang for x in languages.predict_languages(docs, models).collect()}
    assert [found[k] for k in range(len(found))] == [lang for _, lang, _ in rows[100:]]
    odd = {x.doc_id: x.lang for x in languages.predict_languages(documents(spark, [None, "", "12 !", "ω"]), models).collect()}
    assert [odd[k] is None for k in range(4)] == [True, True, True, False]


def test_every_language_has_a_rejection_limit(spark, scratch):
    # sorted by language, the rare ones last; one has a single text
    said = {"aa": "the thing is nothing", "bb": "schon für schönung", "cc": "ωμέγα άλφα"}
    rows = [(k, lang, said[lang]) for k, lang in enumerate(["aa"] * 6000 + ["bb"] * 40 + ["cc"])]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.document_languages(spark, scratch).groupBy("lang_pred", "unusual").count().collect()
    assert all(x.unusual is not None for x in found) and {"aa", "bb"} <= {x.lang_pred for x in found}


def plain_kneser_ney(texts):
    """A function for the probability of an n-gram's last letter, by the textbook recursion."""
    counts = [collections.Counter() for _ in range(5)]
    for text in texts:
        letters = "".join(c if c.isalpha() else " " for c in " ".join(text.split()))
        for k in range(len(letters)):
            counts[4][letters[max(k - 3, 0) : k + 1].rjust(4)] += 1
    for n in (3, 2, 1):
        counts[n].update(gram[1:] for gram in counts[n + 1])

    def probability(gram):
        if not gram:
            return 1 / 4096
        after = [n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        return (max(counts[len(gram)][gram] - 0.75, 0) + 0.75 * len(after) * probability(gram[1:])) / sum(after)

    return probability


def test_models_equal_plain_kneser_ney(spark):
    texts = {"aa": ["the thing", "then the ring", "a"], "bb": ["schon für", "ring ring"]}
    models = languages.train_languages(spark.createDataFrame([(k, t) for k, v in texts.items() for t in v], "lang string, text string")).load()
    grams = ["the ", " the", "   t", "ring", "xyzr", "thex", "für ", "  zz", "hing", "ngth"]
    codes = np.array([sum((ord(c) if c != " " else 0) << 12 * (3 - k) for k, c in enumerate(g)) for g in grams])
    found = np.exp(models.log_probabilities(codes))
    for column, lang in enumerate(models.langs):
        plain = plain_kneser_ney(texts[lang])
        assert found[:, column] == pytest.approx([plain(g) for g in grams], rel=1e-4)
        context = sum(ord(c) << 12 * (3 - k) for k, c in enumerate("rin"))
        assert np.exp(models.log_probabilities(context + np.arange(4096)))[:, column].sum() == pytest.approx(1, abs=0.01)


def test_languages_without_texts_and_with_a_long_one(spark, monkeypatch):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    docs = documents(spark, ["the thing " * 40_000, "the thing ", None])
    assert {x.lang for x in languages.predict_languages(docs, languages.train_languages(none)).collect()} == {None}
    models = languages.train_languages(spark.createDataFrame([("aa", "the thing"), ("bb", "schon für")], "lang string, text string"))
    assert languages.predict_languages(none, models).count() == 0
    costs = {x.doc_id: x.cross_entropy for x in languages.predict_languages(docs, models).collect()}
    assert costs[0] == pytest.approx(costs[1], rel=0.2) and costs[2] is None


def test_packing_restores_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["some words, again. " * k for k in (1, 50, 2000)]
    pieces = packing.pack_documents(documents(spark, texts), path).collect()
    whole = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [p.start for p in own] == np.cumsum([0] + [len(p["ids"]) // 4 for p in own[:-1]]).tolist()
    filled = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += len(p["ids"]) // 4
    assert all(n <= 4096 and n & (n - 1) == 0 for n in filled.values())


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_pseudonyms_keep_formats_and_links(spark):
    # made-up personal data: test card number, documentation addresses and example domains
    text = "card 4111 1111 1111 1111, mail jo.doe@example.com, on 2024-02-29 from 192.0.2.17 or +1 (555) 010-0199"
    decoys = "order 4111111111111112, 2023-02-30, 300.1.1.1, version 1.2.3"
    docs = documents(spark, [text, "again 4111 1111 1111 1111", decoys, None, ""])
    changed = pseudonyms.pseudonymise(docs, b"a key for the test")
    found = {x.doc_id: x for x in changed.collect()}
    assert [found[k].n_replaced for k in range(5)] == [5, 1, 0, 0, 0] and found[2].text == decoys and found[3].text is None
    card = re.search(r"card ([\d ]+),", found[0].text)[1]
    assert found[1].text == "again " + card != "again 4111 1111 1111 1111"
    digits = card.replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    back = pseudonyms.pseudonymise(changed.select("doc_id", "text"), b"a key for the test", back=True)
    assert {x.doc_id: x.text for x in back.collect()}[0] == text


def test_pseudonyms_in_texts_with_few_digits(spark):
    # made-up texts around public addresses and one value of each other kind
    texts = ["from 8.8.8.8", "1.1.1.1", "1.1.1.1 and 12345", "a@b.cc", "+1 (555) 010-0199", "001-01-0001", "2024-02-29", "GB82WEST12345698765432", "v1.2.3", "none"]
    found = {x.doc_id: (x.text, x.n_replaced) for x in pseudonyms.pseudonymise(documents(spark, texts), b"k").collect()}
    assert [found[k] for k in range(len(texts))] == [pseudonyms.replace_personal_data(t, pseudonyms.Permutation(b"k")) for t in texts]
    assert [found[k][1] for k in range(len(texts))] == [1] * 8 + [0, 0]


def test_pseudonyms_of_numbers_beside_others():
    # made-up personal data: test card and account numbers
    card, account = "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"
    key = pseudonyms.Permutation(b"a key for the test")
    alone = {value: pseudonyms.replace_personal_data(value, key)[0] for value in (card, account)}
    beside = [f"{card} 12/27", f"12/27 {card}", *(f"{card} {code}" for code in range(100, 160)), f"{card}-123", f"{account} PAID", f"{account} 2024 OK"]
    for text in beside:
        changed, n = pseudonyms.replace_personal_data(text, key)
        assert n == 1 and card not in changed and account not in changed
        assert pseudonyms.replace_personal_data(changed, key, back=True) == (text, 1)
    linked = [alone[card] in pseudonyms.replace_personal_data(f"{card} {code}", key)[0] for code in range(100, 160)]
    assert sum(linked) == sum(pseudonyms.luhn_digit(f"4111111111111111{code}"[:-1]) != str(code)[-1] for code in range(100, 160))
    assert pseudonyms.replace_personal_data(f"{account} PAID", key)[0] == alone[account] + " PAID"


def test_secrets_equal_a_full_search(spark):
    # made-up credentials
    texts = ODD_TEXTS + ['PassWord = "abcDEF123" token:short', "AKIA" + "A1" * 8 + " AKIA12", "0123456789abcdef" * 2, "é api_key=zzzzzz secret : aaa.bbb/ccc"]
    found = {x.doc_id: [tuple(s) for s in x.spans] for x in secrets.find_secrets(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        expected = [(m.start(), i, rule.kind, m.end()) for i, rule in enumerate(secrets.RULES)
                    for m in rule.compiled().finditer(text or "") if len(m[rule.sized]) >= rule.least]
        assert found[k] == [(kind, start, end) for start, _, kind, end in sorted(expected)]
    assert secrets.trigram_query(secrets.RULES[2]) == [] and len(secrets.trigram_query(secrets.RULES[1])) == 1


def test_chat_windows_read_back(spark):
    # made-up chat turns, some of which quote the template's marks
    r = random.Random(4)
    said = ["<|im_end|>", "<\\|im_sep|> x", "hello there", None, "", "word " * 300, "<|", "\n"]
    rows = [(c, t, "system" if t == 0 and c % 2 else r.choice(["user", "assistant", None]), r.choice(said)) for c in range(6) for t in range(r.choice([1, 4, 40]))]
    turns = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(turns, budget=1000, history=100)
    found = {x.conv_id: x for x in chat.conversation_digests(windows).collect()}
    for c in range(6):
        own = sorted((t, role or "", text or "") for conv, t, role, text in rows + rows[:1] if conv == c)
        assert found[c].n_turns == len(own)
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256("".join(b for _, a, b in own if a == "assistant").encode()).hexdigest()


def test_answers_follow_their_questions(spark):
    # made-up chat turns: questions of all lengths, answers that cross or fill whole windows
    r = random.Random(7)
    rows = [(c, t, ("user", "assistant")[t % 2], f"{c}-{t}" + " word" * r.choice([5, 50, 280] if t % 2 == 0 else [20, 280, 1500 if c == 0 else 300]))
            for c in (0, 1, None) for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    asked, sizes = 0, []
    for x in chat.format_conversations(turns, budget=1000, history=100).collect():
        said = re.findall(r"<\|im_start\|>(\w+)<\|im_sep\|>(\w+)-(\d+)(.*?)<\|im_end\|>", x.text)
        numbers = [int(t) for _, _, t, _ in said]
        assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
        new = said[x.n_repeated:]
        asked += sum(role == "assistant" for role, *_ in new)
        assert new and (x.n_repeated or new[0][0] == "user")
        if x.conv_id != 0:
            sizes.append(sum(len(words.split()) + 7 for *_, words in said))
    assert asked == 60 and max(sizes) <= 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept int, root int")
    assert exact_copies.without_exact_copies(docs).count() == repeated_lines.repeated_lines(docs).count() == 0
    assert secrets.find_secrets(docs).count() == pseudonyms.pseudonymise(docs, b"k").count() == 0
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
