"""The four stacking meta-learners, fitted per fold on the base models' predicted probabilities."""
