SELECT * FROM (${session_actions}) WHERE date BETWEEN '2017-10-20' AND '2019-10-31'
