"""Replies whose direct parent is missing; the mail is made up for the test."""

from changefold.llm import quotation_links


def test_deeper_quotes_link_where_the_parent_is_missing(spark):
    mail = [
        (1, "Shall we meet on Monday?"),
        # 2 is lost; 3 quotes it once and message 1 twice.
        (3, "> > Shall we meet\n> > on Monday?\n>\n> A long answer that nobody else has ever received.\n\nFine."),
        # The shallow quote decides, though the deeper one is longer.
        (4, "> > Shall we meet on Monday?\n> Fine.\n\nSee you."),
        (5, "> > > Shall we meet on Monday?\n\nToo late."),
    ]
    found = quotation_links.conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to, r.text) for r in found} == {
        1: (1, None, mail[0][1]),
        3: (1, 1, "Fine."),
        4: (1, 3, "See you."),
        5: (1, 1, "Too late."),
    }
