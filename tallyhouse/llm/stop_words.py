"""Stop words for English, German, French and Spanish. They occur frequently in natural prose."""

STOP_WORDS_BY_LANGUAGE = {
    "en": """a about an and are as at be been but by can for from had has have he her his i if in
        is it its not of on or she that the their there they this to was we were which will with
        would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für
        hat ich im in ist mit nach nicht oder sich sie sind um und von war wie wird zu zum zur""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous
        on ou par pas plus pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más me no o para pero
        por que se si sin sobre son su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
