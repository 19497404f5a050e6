"""Terms of abuse by language, as whole words in lower case.

Words that mean something harmless in another of the languages ("con", "dick", "retard") are left out, so
texts in mixed or unknown languages can be held against all lists at once.
"""

#: Words that hardly ever stand in a text without insulting someone.
INSULTS = {
    "en": """arsehole arseholes asshole assholes bastard bastards bellend bitch bitches bullshitter cocksucker cunt cunts
        dickhead dickheads dimwit dimwits dipshit douchebag douchebags dumbass dumbasses faggot faggots fuckface fucker
        fuckers fuckwit halfwit halfwits idiot idiots imbecile imbeciles jackass lowlife lowlifes moron moronic morons
        motherfucker motherfuckers nigger niggers nitwit nitwits numbskull pisshead prick pricks retarded scum scumbag
        scumbags shithead shitheads skank slut sluts subhuman subhumans tosser tossers twat twats wanker wankers whore
        whores""",
    "de": """abschaum arschloch arschlöcher bastarde blödmann depp deppen dreckskerl dreckspack drecksau dummkopf dummköpfe
        fotze fotzen hurensohn hurensöhne idioten idiotin idiotisch kanake kanaken missgeburt mistkerl miststück schlampe
        schlampen schwachkopf schwachköpfe schweinehund schwuchtel schwuchteln spast spasti trottel untermensch
        untermenschen vollidiot vollidioten vollpfosten volltrottel wichser""",
    "fr": """abruti abrutie abrutis bougnoule bougnoules bâtard bâtards connard connards connasse connasses crétin crétine
        crétins débile débiles enculé enculés enfoiré enfoirés idiote idiotes imbécile imbéciles lopette ordures pouffiasse
        pétasse pétasses putain raclure salaud salauds salopard salopards salope salopes tapette tapettes
        trouduc""",
    "es": """baboso babosos cabrón cabrones capullo estúpida estúpidas estúpido estúpidos gilipollas hijoputa idiota idiotas
        imbécil imbéciles maldito malditos malnacido malnacidos maricón maricones mierdoso pendeja pendejo pendejos puta
        putas soplapollas subnormal subnormales tarado tarados zorra zorras""",
}
#: Words that insult when aimed at someone, but also stand in texts that don't.
SLIGHTS = {
    "en": """clown clowns coward cowards creep creeps crybaby degenerate degenerates despicable disgrace disgusting dumb
        filth filthy freak freaks fuck fucking garbage ignorant loser losers parasite parasites pathetic pig pigs repulsive
        shit shitty stupid trash ugly useless vermin vile worthless""",
    "de": """abartig armselig blöd blöde dumm dumme dreckig ekelhaft erbärmlich feigling hässlich jämmerlich nutzlos
        parasit parasiten scheiß scheiße schwachsinnig versager wertlos widerlich ungeziefer""",
    "fr": """bouffon bouffons clochard dégoûtant dégoûtante dégueulasse lâche merde minable minables méprisable nul nulle
        pathétique pourriture ridicule répugnant stupide stupides vermine""",
    "es": """asco asquerosa asqueroso basura cobarde cobardes despreciable escoria inútil inútiles mierda miserable patética
        patético payaso payasos perdedor perdedores repugnante tonta tonto tontos""",
}


def all_terms(by_language: dict[str, str]) -> list[str]:
    return sorted({term for terms in by_language.values() for term in terms.split()})
