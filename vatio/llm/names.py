"""Names of people that are recognised and drawn from, and words that look like names."""

#: Given names by gender and script.
GIVEN = {
    "female latin": """Agnieszka Alice Amelia Amina Ana Andrea Angela Anita Anna Anne Barbara Beatriz Camille Carmen Caroline Catherine Charlotte
        Christina Claire Claudia Cristina Deborah Diana Elena Elizabeth Emily Emma Eva Fatima Fiona Gabriela Hannah Heidi Helen Ingrid Isabel
        Isabella Jane Jennifer Jessica Joanna Julia Julie Karen Katarina Katharina Kavita Laura Lena Linda Lisa Louise Lucia Lucy Magdalena
        Margaret Maria Marie Marta Martina Mary Mei Michelle Monica Monika Nadia Nancy Nicole Nina Olga Olivia Patricia Paula Petra Priya
        Rachel Rebecca Rosa Ruth Sandra Sara Sarah Silvia Sofia Sophie Susan Svetlana Teresa Ursula Valentina Victoria Yuki Zoe""".split(),
    "male latin": """Adam Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Antonio Arjun Arthur Benjamin Brian Carlos Charles
        Christian Christopher Daniel David Dennis Diego Dmitri Edward Eric Felix Fernando Francisco Frank Gabriel George Gregory Hans Hassan
        Henry Hiroshi Hugo Ibrahim Igor Ivan Jakub James Jan Javier Jean Jeffrey Joao John Jonathan Jorge Jose Joseph Juan Kevin Klaus Lars
        Louis Luca Luis Lukas Marco Martin Matthew Michael Miguel Mohammed Nicholas Nikolai Oliver Omar Oscar Pablo Patrick Paul Pedro Peter
        Philip Pierre Rahul Raj Richard Robert Samuel Sergei Simon Stefan Stephen Steven Thomas Timothy Tomas Victor Vladimir Walter William Wolfgang""".split(),
    "female cyrillic": "Алина Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Надежда Наталья Оксана Ольга Светлана Татьяна Юлия".split(),
    "male cyrillic": "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Пётр Роман Сергей Степан Юрий".split(),
}
#: Family names by script.
FAMILY = {
    "latin": """Ahmed Allen Alvarez Anderson Andersson Becker Bernard Brown Campbell Carter Chen Clark Costa Davies Davis Diaz Dubois Durand
        Evans Fernandes Fernandez Ferrari Fischer Garcia Gomez Gonzalez Gupta Hansen Harris Hernandez Hoffmann Hughes Ivanov Jackson Jansen
        Jensen Jimenez Johansson Johnson Jones Kaminski Khan Kim Kowalski Kumar Laurent Lefebvre Leroy Lewis Lopez Martin Martinez Mayer
        Meyer Miller Mitchell Moore Moreau Moreno Morgan Morris Mueller Muller Murphy Nakamura Nelson Nguyen Nielsen Novak Nowak Olsen Patel
        Perez Petrov Petrova Phillips Popov Ramirez Richter Rivera Roberts Robinson Rodriguez Romano Rossi Ruiz Russo Sanchez Santos Sato
        Schmidt Schneider Schulz Schwarz Scott Sharma Silva Singh Smirnov Smith Suzuki Svensson Tanaka Taylor Thompson Torres Vasquez Wagner
        Walker Wang Watson Weber Williams Wilson Wojcik Yamamoto Zhang Zimmermann""".split(),
    "cyrillic": "Бондаренко Васильев Иванов Иванова Коваленко Кравченко Кузнецов Лысенко Мельниченко Петров Петрова Попов Савченко Сидоров Смирнов Смирнова Соколов Ткаченко Шевченко".split(),
}
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Señor|Señora|Monsieur|Madame"
#: Capitalised words that are no part of a name: words that begin sentences, greetings, offices, bodies and places.
NO_NAME = set(
    """A After All Also An And As At Because Before But By Dear For Friday From Good Hello Her Here Hi His How I If In Is It Its Last Later Many
    Monday My New Next No Not Now Of On Once One Or Our Perhaps Please Saturday She He Since Some Sunday Thanks That The Their Then There These
    They This Those Thursday To Today Tomorrow Tuesday Two Was We Wednesday What When Where While Who Why With Yes Yesterday You Your
    Der Die Das Den Dem Ein Eine Und Aber Im Am Le La Les Un Une Des Du Et Mais El Los Las Y Pero En
    Sir Madam Team Friend Friends Colleague Colleagues Customer Customers Member Members Service Support Sales Office Minister President Prime
    Vice Chief Director Manager Secretary Chancellor King Queen Prince Princess Saint Council Court Committee Company Bank Group House Press
    State States United Nations Union Party Airport Avenue Bridge Church City College County Day Hospital Hotel Island Lake Park River Road
    School Square Station Street University Award Prize Cup Institute Museum North South East West""".split()
)
#: Names that are also months or common words; alone they are no name.
ALSO_WORDS = set("April August Faith Grace Hope Joy June Mark May Rose Summer Will Young White Black Green Brown Long King Price Rich Bush Stone Rivera Costa Silva Santos Day".split())
