"""Lists of common names and places, in lower case, for finding personal data.

Names that are also everyday words in English, German, French or Spanish are
left out, since capitals alone do not tell them apart.
"""

from __future__ import annotations

GIVEN_NAMES = frozenset("""
aaron abigail adam adrian agnes ahmed aisha alan albert alejandro alexander alexandra alfred alice alicia amanda amelia amina amy
ana anders andrea andreas andrew angela anita anna anne annette anthony antoine antonio arthur barbara beatriz benjamin bernard
bernd birgit brandon brenda brian bruno camille carla carlos carmen caroline catherine charles charlotte christian christina
christine christophe christopher claire claudia claus cynthia daniel daniela david deborah denise dennis diana diego dieter dmitri
dominique donald donna dorothy eduardo edward elena elisabeth elizabeth emily emma enrique eric erika esther eva evelyn fatima felipe
fernando florian francisco franz françois françoise friedrich gabriel gabriela george gerard gerhard gisela gloria gregory guillaume
gustavo hannah hans heather heike heinrich helen helena helga henri henry hiroshi ibrahim igor ines ingrid irina isabel isabella
ivan jacob jacqueline jacques james jane janet javier jean jeffrey jennifer jessica joan joachim johann john jonas jonathan jorge
josé jose joseph joshua juan juana judith julia julie jürgen karen karin karl katharina katherine kathleen kenneth kevin klaus laura
lauren laurent leonard leticia linda lisa louise lucas lucía luis lukas madeleine manfred manuel marco margaret maria maría marie
markus martha martina mary mateo matthew matthias megan mehmet melissa michael michel michelle miguel mohamed mohammed monika muhammad
nancy natalia natalie nathan nicholas nicole nikolai nina olga oliver olivia omar oscar pablo pamela patricia patrick paul paula pedro
peter petra philip philippe pierre priya rachel rafael raquel ralf rebecca renate ricardo richard robert roberto ronald ruth ryan
sabine samantha samuel sandra sara sarah sebastian sergei sergio sharon sofia sophia sophie stefan stefanie stephanie stephen steven
susan susanne svetlana sylvie teresa theresa thierry thomas timothy tobias ulrich ursula valentina valerie vanessa véronique vladimir
walter werner william wolfgang xavier yasmin yuki yves zoe
""".split())

FAMILY_NAMES = frozenset("""
adams aguilar ahmed alexander ali allen alonso alvarez álvarez anderson andersson bailey bauer becker bennett bergmann bernard bianchi
bonnet campbell castillo castro chen clark clarke collins cruz davies davis delgado díaz diaz domínguez dubois dupont durand edwards
evans fernandez fernández ferrari fischer flores fontaine fournier garcia garcía garnier gomez gómez gonzalez gonzález gupta gutiérrez
gutierrez hansen harris hartmann hernandez hernández herrera hoffmann hughes huber ibrahim ivanov jackson jansen jensen jiménez jimenez
johansson johnson jones kaiser kaufmann keller khan kim kowalski krause krüger kumar lambert lefebvre lefevre lehmann lewis lopez lópez
martin martinez martínez mendoza meyer miller mitchell moreau morales moreno morgan müller mueller murphy muñoz navarro nelson nguyen
novak nowak ortega ortiz parker patel pereira perez pérez peterson petrov phillips popov ramirez ramírez ramos reyes richardson rivera
roberts robinson rodriguez rodríguez romero rossi rousseau roux ruiz sanchez sánchez santos schmidt schmitt schneider schröder schulz
schulze schwarz scott sharma silva singh smirnov smith suárez suzuki tanaka taylor thompson torres turner vargas vasquez vázquez
wagner walker watson weber werner williams wilson wright yamamoto zhang zimmermann
""".split())

PLACES = frozenset("""
aachen,alicante,amsterdam,argentina,athens,atlanta,australia,austria,bangkok,barcelona,basel,beijing,belgium,belgrade,berlin,bilbao,
birmingham,bogotá,bolivia,bordeaux,boston,brazil,bremen,brisbane,bristol,brussels,bucharest,budapest,buenos aires,bulgaria,cairo,
california,canada,cape town,caracas,chicago,chile,china,cologne,colombia,copenhagen,croatia,cuba,dallas,denmark,denver,detroit,deutschland,
dortmund,dresden,dubai,dublin,düsseldorf,ecuador,edinburgh,egypt,england,españa,finland,florence,florida,france,frankfurt,geneva,germany,
glasgow,granada,greece,grenoble,hamburg,hannover,helsinki,hong kong,houston,hungary,india,indonesia,iran,iraq,ireland,israel,istanbul,
italy,jakarta,jerusalem,johannesburg,kenya,kiev,kyiv,köln,leeds,leipzig,lisbon,liverpool,london,los angeles,lyon,madrid,manchester,
marseille,melbourne,mexico,mexico city,miami,milan,montpellier,montreal,morocco,moscow,mumbai,munich,murcia,münchen,málaga,nairobi,
nantes,naples,netherlands,new delhi,new york,new york city,new zealand,nigeria,norway,nuremberg,nürnberg,osaka,oslo,ottawa,pakistan,
paraguay,paris,peru,philadelphia,philippines,poland,portugal,prague,quebec,quito,rio de janeiro,romania,rotterdam,russia,salzburg,
san diego,san francisco,santiago,scotland,seattle,seoul,serbia,sevilla,seville,shanghai,singapore,south africa,spain,stockholm,
strasbourg,stuttgart,sweden,switzerland,sydney,são paulo,taiwan,texas,thailand,tokyo,toronto,toulouse,turin,turkey,ukraine,
united kingdom,united states,uruguay,valencia,vancouver,venezuela,vienna,vietnam,warsaw,washington,wien,zaragoza,zurich,zürich
""".replace("\n", "").strip(",").split(","))
