"""Frequent function words of the supported languages, for telling prose from navigation."""

from __future__ import annotations

ENGLISH = """a about after all also an and are as at be been but by can for from had has have he her his if in into is
it its more not of on one or our she so than that the their them there they this to up was we were what when which
who will with would you your"""

FRENCH = """à au aussi aux avec ce ces cette comme dans de des du elle elles en est et être il ils je la le les leur
leurs lui mais ne nous on ont ou par pas plus pour qu que qui sa se ses son sont sur un une vous"""

GERMAN = """als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat
ich ihr im in ist mit nach nicht noch nur oder sein sich sie sind so über um und von vor war was wie wir zu zum zur"""

SPANISH = """a al como con de del desde dos el ella en entre era es esta este están fue ha hay la las le les lo los más
me muy no nos o para pero por que se ser si sin sobre son su sus también un una uno y ya"""

STOP_WORDS = frozenset(" ".join([ENGLISH, FRENCH, GERMAN, SPANISH]).split())
