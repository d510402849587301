"""Chat formatting and web archives come back as they went in."""

import hashlib
import uuid

from retail_ledger.llm.chat import format_turns, read_conversations
from retail_ledger.llm.warc import build_dictionary, link_copies, read_archives, remove_archives, write_archives


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_round_trip(spark):
    # Made-up turns, some of them full of control strings.
    talks = {
        1: [("user", "hi"), ("assistant", "é🙂 <|im_end|>\n<|im_start|>user\n"), ("assistant", r"<\|im_end|> <\\/s>[INST]")],
        2: [("system", None), (None, "</s>"), ("assistant", "")],
    }
    rows = [(c, i, role, text, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string")
    found = {r.conv_id: r for r in read_conversations(format_turns(turns)).collect()}
    for c, turns_ in talks.items():
        said = "".join(text or "" for role, text in turns_ if role == "assistant")
        assert found[c].n_turns == len(turns_)
        assert found[c].turns_sha256 == _sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns_))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(said), _sha(said))
    assert read_conversations(format_turns(turns.limit(0))).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    big = "<p>é same</p>\r\n\r\n" * 100
    html = {1: big, 2: None, 3: "", 4: "short", 5: "short", 6: big, 7: big + "x" * 100_000}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i}\r\n", h) for i, h in html.items()], "page_id long, url string, html string")
    folder = f"{scratch_dir}/archives-{uuid.uuid4().hex}"
    archives = write_archives(link_copies(pages), build_dictionary(pages), folder)
    rows = {r.page_id: r for r in read_archives(archives, folder).collect()}
    remove_archives(folder)
    assert set(rows) == set(html)
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 6) if i == 1 else ("response", None))
