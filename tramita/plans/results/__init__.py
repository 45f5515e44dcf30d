"""Results posted by the filing bots and the ledger that stores them."""
