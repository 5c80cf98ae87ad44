"""DataFrame-to-DataFrame operators: reports, rankings, insights and checks."""
