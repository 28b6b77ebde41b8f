SELECT * EXCLUDE (side) FROM (${change_effects}) WHERE side = 'sale'
