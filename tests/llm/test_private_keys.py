"""No part of a private key is left by redaction."""

from changefold.llm import secret_scan

# Made up for the test: these lines are no key.
BODY = "\n".join(["MIIEmadeUpForTheTest+" + "Ab1/" * 10 + "xyz"] * 3 + ["deadbeef" * 8, "c2hvcnQ="])
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
CASES = {
    f"My key:\n{BEGIN}\n{BODY}\n{END}\nKeep it well.": "My key:\n[private_key]\nKeep it well.",
    f"secret = {BEGIN}\n{HEADERS}{BODY}\n{END} and {BEGIN}\n{BODY}\n{END}": "secret = [private_key] and [private_key]",
    f"{BEGIN}\n{BODY}\n\nThe rest of the page.": "[private_key]\n\nThe rest of the page.",
    f"{BEGIN}\n{HEADERS}{BODY}": "[private_key]",
    f"{BEGIN}\r\nMIIEshort\r\nabc=\r\nNow to other things.": "[private_key]\r\nNow to other things.",
    '{"key": "' + f"{BEGIN}\n{BODY}\n".replace("\n", "\\n") + '"}': '{"key": "[private_key]\\n"}',
    f"A file starts with {BEGIN} and then the key.": "A file starts with [private_key] and then the key.",
    f"{BEGIN}\n" + "Ab1/" * 50_000 + f"\n{END}.": "[private_key].",
    f"{BEGIN}\n" + ("Ab1/" * 16 + "\n") * 5_000 + "Done with it.": "[private_key]\nDone with it.",
}


def test_redaction_removes_the_whole_key(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == list(CASES.values())
