"""Models trained on labeled pairs and vertices, using triangle counts as features."""
