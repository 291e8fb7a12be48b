"""Stop words for several languages. They are frequent in prose but rare in navigation menus."""

_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für "
    "hat ich im in ist mit nach nicht noch oder sich sie sind so um und von war wie wir wird zu",
    "en": "a about after all an and are as at be been but by can for from had has have he her his "
    "i if in into is it its not of on one or she so than that the their there they this to was we "
    "were when which who will with would you",
    "es": "a al como con de del el en es esta este fue ha la las le lo los más no o para pero por "
    "que se sin su sus un una y",
    "fr": "à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on "
    "ou par pas plus pour que qui sa se son sont sur un une",
}

STOP_WORDS = frozenset(" ".join(_BY_LANGUAGE.values()).split())
