"""Plans: the cleaning, dataset, analysis and loading jobs built from operators."""
