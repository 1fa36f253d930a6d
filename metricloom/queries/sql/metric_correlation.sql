FROM correlations WHERE abs(correlation) >= 0.87
