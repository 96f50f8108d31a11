SELECT * EXCLUDE (_id) FROM talks WHERE slug = 'elvane_tormiquel_the_tidal_clock_1'
