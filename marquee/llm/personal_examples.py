"""A small labelled table of made-up sentences: personal data stands in brackets
after its kind.  Nobody's data is in it; names, numbers and addresses are invented."""

EXAMPLES = """
call me at [phone +1 (212) 555-0147] after nine
you can reach the office on [phone (212) 555-0147] every day
my number is [phone 212-555-0147] and hers is [phone 212.555.0199]
tel [phone 030 5550 1234] or [phone +49 30 5550 1234]
ring [phone +44 20 7946 0018], not the old line
fax: [phone 555-010-4477].
the desk [phone +33 1 99 00 12 34] answers slowly
Rufen Sie [phone +49 (30) 555-0123] an und fragen
write to [email ann.lee@mail.example.com] for the notes
contact [email j_doe+news@example.org], please
send it to [email team@example.co.uk] before noon
she signs as [email müller@bücher.example] in her letters
Mail: [email info@example.net].
the server [ip 192.0.2.17] did not answer
login from [ip 198.51.100.23] was refused, then from [ip 203.0.113.9]
host [ip 10.0.0.254] and gateway [ip 10.0.0.1] are up
address [ip 192.0.2.44]:8080 is closed
paid with [card 4111 1111 1111 1111] at the counter
card [card 4111111111111111] was declined
charge [card 5500-0000-0000-0004] or the other one
old card [card 3400 000000 00009] has expired
Carte [card 4111.1111.1111.1111] est perdue
the meeting starts at 10:30 on 12.05.2021 in room 404
in 1987 about 1,250,000 people lived there
version 3.11.4 came out after version 3.10
the price rose from 12.50 to 13.75 in 2019
see pages 112-118 and table 7 of the report
order 8841 has 12 items and weighs 3.5 kg
the score was 3-2 after 90 minutes
it was 25 (twenty-five) degrees, or 77 in the other scale
chapter 12 (pp. 200-245) covers the years 1914-1918
The old house stands near the river, and nobody lives there.
Licensed under CC BY-NC 4.0 by the authors
follow @example or #news for more
the ratio is 0.0314159265 or so
token = 9f86d081884c7d659a2feaa0c55ad015
build 20230614120000 passed all checks
from 2020-01-01 to 2020-12-31 every day counts
the work was due by 2018-11-30 and came late
on 2021-07-15 we left the coast
born 1962-03-09, she moved north before 1985-10-21.
about 300 000 000 metres per second
isbn 978-3-16-148410-0 is out of print
La maison est grande, et le jardin aussi.
Das alte Haus steht am Fluss und ist leer.
"""
