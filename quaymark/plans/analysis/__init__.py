"""Business analysis: seven standard queries over the marts, and further analyses over the fact tables."""
