"""Exact token-overlap search that avoids all-pairs comparison on common tokens.

Items with identical tokens are first deduplicated into one *profile*. Candidate pairs of profiles
are then generated in one of three ways, and every pair is scored on its full token lists.

* By *rare* token. Its document frequency is low enough to compare all profiles that contain it.
  Each task does this in memory and emits only the best matches.
* By shared subset of *common* tokens. Each profile enumerates the subsets of its common tokens.
  All profiles containing a subset overlap equally on it, so only the few that win the tie-break,
  its *leaders*, can be a best match through that subset. A token that appears in a third of all
  items therefore costs one row per profile rather than one per pair. Profiles with the same common
  tokens share a *core*, whose subsets are enumerated only once.
* By *prefix*, for *long* profiles with too many common tokens to enumerate their subsets. These
  are joined on a prefix of the shared tokens, which is extended one token at a time while many
  profiles share it. Prefixes that cannot reach a profile's current best score are pruned.
"""

from lectern.operators.overlap.keys import EXACT, Effort
from lectern.operators.overlap.search import best_partners, overlapping_pairs

__all__ = ["EXACT", "Effort", "best_partners", "overlapping_pairs"]
