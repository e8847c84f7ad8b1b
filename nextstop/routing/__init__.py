"""Route planning: sequence a wave's pending stops and find paths over known legs."""
