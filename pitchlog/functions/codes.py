"""Event and tag codes of the match-event vocabulary."""

# Event type codes (eventId).
DUEL = 1
FOUL = 2
FREE_KICK = 3
PASS = 8
SHOT = 10
# Valid eventId values run from 1 to 10.
EVENT_ID_MIN = 1
EVENT_ID_MAX = 10

# Sub-event code (subEventId) of a penalty kick.
PENALTY = 35

# Tag ids: goal, own goal, key pass, neutral duel, won duel, accurate, inaccurate.
GOAL = 101
OWN_GOAL = 102
KEY_PASS = 302
DUEL_NEUTRAL = 702
DUEL_WON = 703
ACCURATE = 1801
INACCURATE = 1802

# Match periods: first half, second half, first and second extra time.
MATCH_PERIODS = ("1H", "2H", "E1", "E2")

# Starting value of every player rating and chemistry score.
RATING_SEED = 0.5
CHEMISTRY_SEED = 0.5
